"""Star schema and dashboard queries. Each query that needs a warehouse builds it in a new directory."""

from pyspark.sql import DataFrame, SparkSession

from staplestat.jobs.explore import run_explore
from staplestat.jobs.merge import run_merge
from staplestat.jobs.serving import run_overview, run_selection_export
from staplestat.jobs.warehouse import DIMENSIONS, Warehouse, run_warehouse
from staplestat.operators import dashboard
from staplestat.operators.star import StarSchema
from staplestat.operators.summaries import histogram
from staplestat.plans.inputs import load_margins, load_panel
from staplestat.sources import tables
from staplestat.sources.scratch import new_folder

MONTHLY_AVERAGES = """
    SELECT commodity, year_month, count(*) AS n_rows, count(DISTINCT state) AS n_states,
           avg(retail_price) AS avg_retail, avg(wholesale_price) AS avg_wholesale, avg(margin_pct) AS avg_margin
    FROM fact_price_view
    GROUP BY commodity, year_month
"""


def _build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> StarSchema:
    return run_warehouse(
        spark,
        tables.location(data_dir, "price_panel"),
        output_dir or new_folder(spark, "warehouse"),
    )


def _create_warehouse_folder(spark: SparkSession, data_dir: str) -> str:
    output_dir = new_folder(spark, "warehouse")
    _build_warehouse(spark, data_dir, output_dir)
    return output_dir


def job_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panel into a star schema and return the fact table joined to its dimensions."""
    return _build_warehouse(spark, data_dir).joined()


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the fact table and the three dimension tables."""
    return _build_warehouse(spark, data_dir).row_counts()


def star_sql(
    spark: SparkSession, data_dir: str, statement: str = MONTHLY_AVERAGES
) -> DataFrame:
    """Run a SQL statement against the star schema; the default returns monthly averages per commodity."""
    return _build_warehouse(spark, data_dir).sql(statement)


def star_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new dates, late reports and corrections into the fact table and return the result."""
    return run_merge(
        spark,
        tables.location(data_dir, "price_feed"),
        _create_warehouse_folder(spark, data_dir),
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states, commodities and date bounds for the dashboard filters, using only the dimension tables."""
    warehouse = Warehouse(spark, new_folder(spark, "warehouse"))
    warehouse.replace_dimensions(load_panel(spark, data_dir))
    return dashboard.filter_options(*map(warehouse.table, DIMENSIONS))


def job_dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard heat map data: median margin per state and commodity, with state rank and colour cap."""
    return run_overview(spark, _create_warehouse_folder(spark, data_dir))


def job_selection_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rows of each dashboard selection to CSV, then read them back and return them."""
    return run_selection_export(
        spark,
        tables.location(data_dir, "selections"),
        _create_warehouse_folder(spark, data_dir),
    )


def job_dashboard_explore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dashboard selection's scatter points, histogram and export, and return its status and counts."""
    return run_explore(
        spark,
        tables.location(data_dir, "selections"),
        _create_warehouse_folder(spark, data_dir),
    )


def selection_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin histogram for each dashboard selection."""
    selected_df = dashboard.apply_selections(
        load_margins(spark, data_dir), tables.load(spark, data_dir, "selections")
    )
    return histogram(selected_df, ["selection_id"])
