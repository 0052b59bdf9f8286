"""Build the dashboard's explore outputs per selection: status and counts, scatter points, histogram and download."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.jobs.layout import OutputLayout
from staplestat.jobs.serving import export_selected
from staplestat.jobs.warehouse import Warehouse
from staplestat.operators import dashboard
from staplestat.operators.summaries import histogram
from staplestat.session import run_concurrently
from staplestat.sources import files, tables
from staplestat.sources.scratch import temporary_table

SUMMARY_SCHEMA = (
    "selection_id bigint, status string, n_rows bigint, n_margins bigint, n_points bigint, "
    "wholesale_min double, wholesale_max double, retail_min double, retail_max double"
)


def explore(
    warehouse: Warehouse, selections_df: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite `summary`, `points`, `histograms` and `downloads` in `output_dir`, and return the summary.

    The fact table is scanned once, skipping files and pages that cannot match the selections.
    """
    with temporary_table(warehouse.selected(selections_df)) as selected_df:
        builders = {
            "summary": lambda: dashboard.selection_summaries(
                selections_df, selected_df
            ),
            "points": lambda: dashboard.scatter_points(selected_df),
            "histograms": lambda: histogram(
                selected_df.filter(F.isnotnull("margin_pct")), ["selection_id"]
            ),
        }
        run_concurrently(
            warehouse.spark,
            lambda: export_selected(selected_df, files.join(output_dir, "downloads")),
            *[
                lambda name=name: tables.overwrite(
                    builders[name](), files.join(output_dir, name)
                )
                for name in builders
            ],
        )
    return tables.read(
        warehouse.spark, files.join(output_dir, "summary"), SUMMARY_SCHEMA
    )


def run_explore(spark: SparkSession, selections_path: str, output: str) -> DataFrame:
    """Build the explore outputs for a table of selections from the warehouse under `output`; return the summary."""
    selections_df = tables.read(spark, selections_path, tables.SELECTIONS)
    return explore(
        Warehouse(spark, output), selections_df, OutputLayout(output).explored
    )


def run_selection(
    spark: SparkSession,
    output: str,
    states: Sequence[str],
    commodities: Sequence[str],
    start: datetime.date,
    end: datetime.date,
    selection_id: int = 0,
) -> DataFrame:
    """Build one selection's explore outputs from the warehouse under `output`, in a directory named after its ID."""
    selection_df = tables.from_rows(
        spark, [(selection_id, states, commodities, start, end)], tables.SELECTIONS
    )
    return explore(
        Warehouse(spark, output),
        selection_df,
        files.join(OutputLayout(output).single_selections, str(selection_id)),
    )
