"""Build the serving tables: the dashboard's overview, exports and evidence, and the brief's lead table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.jobs.analysis import read_state_effects
from staplestat.jobs.layout import OutputLayout
from staplestat.jobs.warehouse import Warehouse
from staplestat.operators import dashboard, effects
from staplestat.operators.summaries import cell_medians
from staplestat.operators.variance_tests import INTERVENED_COMMODITIES
from staplestat.sources import files, tables
from staplestat.sources.csv_files import read_csv, write_csv
from staplestat.sources.documents import read_document

OVERVIEW_SCHEMA = (
    "state string, commodity string, n bigint, median_margin double, state_mean double, state_rank bigint, "
    "color_cap double"
)
EXPORT_SCHEMA = (
    "selection_id bigint, date date, state string, commodity string, retail_price double, "
    "wholesale_price double, margin_pct double"
)
_EVIDENCE_SCHEMA = """
    eda struct<n_margins: bigint, median_margin: double, commodity_summary: array<struct<n: bigint>>>,
    primary_hypothesis struct<n_significant: bigint>,
    confounder_model struct<r_squared: double, condition_number: double, state_vif_summary: struct<mean: double>>,
    secondary_hypotheses struct<
        volatility: struct<variance_ratio: double, levene_p: double>,
        monthly_dispersion: array<struct<commodity: string, year_month: string, cv_across_states: double>>
    >,
    robustness struct<bootstrap_median: struct<ci_low: double, ci_high: double>>
"""


def run_overview(spark: SparkSession, output: str) -> DataFrame:
    """Write the state-by-commodity median margin matrix in long format and by state, and return the long format."""
    layout = OutputLayout(output)
    medians_df = cell_medians(
        Warehouse(spark, output).open().view().filter(F.isnotnull("margin_pct"))
    )
    tables.overwrite(dashboard.overview_matrix(medians_df), layout.overview)
    matrix_df = tables.read(spark, layout.overview, OVERVIEW_SCHEMA)
    tables.overwrite(
        dashboard.matrix_rows(matrix_df).orderBy("state_rank"), layout.overview_by_state
    )
    return matrix_df


def export_selected(selected_df: DataFrame, path: str) -> None:
    """Write the result of `Warehouse.selected` as CSV, partitioned by `selection_id`.

    Empty selections have no directory. Large selections are split across multiple files, each with a header.
    """
    write_csv(selected_df.hint("rebalance", "selection_id"), path, ["selection_id"])


def run_selection_export(
    spark: SparkSession, selections_path: str, output: str
) -> DataFrame:
    """Export each selection's warehouse rows as CSV to its own directory, and return the exported rows."""
    path = OutputLayout(output).exports
    selections_df = tables.read(spark, selections_path, tables.SELECTIONS)
    export_selected(Warehouse(spark, output).selected(selections_df), path)
    return read_csv(spark, path, EXPORT_SCHEMA).fillna("")


def run_evidence(
    spark: SparkSession, output: str, commodity: str = INTERVENED_COMMODITIES[0]
) -> DataFrame:
    """Return the dashboard's evidence table from the results document under `output`, without reading the panel.

    There is one row per month of the commodity's dispersion series, or a single row with a null month if the series
    is empty. The headline metrics, model diagnostics and volatility test results are repeated on every row.
    """
    results_path = OutputLayout(output).results
    if not files.exists(spark, results_path):
        raise FileNotFoundError(
            f"There are no stored results at {results_path}. Run the analysis first."
        )
    dispersion_series = F.filter(
        "secondary_hypotheses.monthly_dispersion",
        lambda entry: entry.commodity == commodity,
    )
    return (
        read_document(spark, results_path, _EVIDENCE_SCHEMA)
        .select(
            F.inline_outer(dispersion_series),
            "eda.n_margins",
            "eda.median_margin",
            "robustness.bootstrap_median.*",
            "primary_hypothesis.n_significant",
            F.size("eda.commodity_summary").cast("long").alias("n_commodities"),
            "confounder_model.r_squared",
            "confounder_model.condition_number",
            F.col("confounder_model.state_vif_summary.mean").alias("vif_mean"),
            "secondary_hypotheses.volatility.*",
        )
        .drop("commodity")
    )


def run_brief_table(spark: SparkSession, output: str) -> DataFrame:
    """Export the lowest and highest state effects from the results document as CSV, and return them."""
    layout = OutputLayout(output)
    extremes_df = effects.extreme_effects(
        effects.with_error_bars(read_state_effects(spark, layout.results))
    )
    write_csv(extremes_df.coalesce(1), layout.brief_table)
    return extremes_df
