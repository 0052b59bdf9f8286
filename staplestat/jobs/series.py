"""Write the panel bucketed by series and build the time series reports."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staplestat.jobs.layout import OutputLayout
from staplestat.operators import series
from staplestat.session import run_concurrently
from staplestat.sources import tables
from staplestat.sources.bucketed import overwrite_bucketed, read_bucketed
from staplestat.sources.run_log import logged_run

# Each bucket is read and sorted by a single task.
ROWS_PER_BUCKET = 5_000_000


def write_bucketed_by_series(panel_df: DataFrame, path: str) -> DataFrame:
    """Write the panel bucketed by series key and sorted by date, and return the bucketed table.

    Operations keyed on state and commodity then need no shuffle. A series has at most one row per day, so large
    states or commodities do not skew the buckets.
    """
    spark = panel_df.sparkSession
    num_buckets = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(panel_df.count() / ROWS_PER_BUCKET),
    )
    overwrite_bucketed(panel_df, path, num_buckets, tables.SERIES_KEY, ["date"])
    return read_bucketed(spark, path)


def run_series(spark: SparkSession, panel_path: str, output: str) -> DataFrame:
    """Write the bucketed panel, price changes and reporting gaps under `output`, and return the wholesale changes.

    The panel is shuffled only once; these reports and later queries through `read_bucketed` reuse the bucketing.
    """
    layout = OutputLayout(output)
    panel_df = tables.read(spark, panel_path, tables.PRICE_PANEL)
    builders = {
        layout.wholesale_changes: series.price_changes,
        layout.retail_changes: partial(series.price_changes, price="retail_price"),
        layout.reporting_gaps: series.reporting_gaps,
    }
    outputs = {path: build(panel_df).schema.toDDL() for path, build in builders.items()}
    outputs[layout.panel_by_series] = tables.PRICE_PANEL
    with logged_run(
        spark, layout.run_log, "series", {str(panel_path): tables.PRICE_PANEL}, outputs
    ):
        bucketed_df = write_bucketed_by_series(panel_df, layout.panel_by_series)
        run_concurrently(
            spark,
            *[
                partial(tables.overwrite, build(bucketed_df), path)
                for path, build in builders.items()
            ],
        )
    return tables.read(
        spark, layout.wholesale_changes, outputs[layout.wholesale_changes]
    )
