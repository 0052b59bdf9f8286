"""Incrementally update the wide panel and the latest wholesale prices from the feed of individual reports.

The earliest received report determines each price, even if it reaches the stream out of order. A streaming
aggregation tracks that report per day and emits the days updated by each batch; only their partitions are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staplestat.functions.prices import WHOLESALE, margin, relative_change, year_month
from staplestat.jobs.layout import OutputLayout
from staplestat.operators.contracts import usable_report_contract
from staplestat.operators.feed import REPORT_COLUMNS, deduplicate_reports
from staplestat.operators.panel import PRICE_COLUMNS, has_any_price
from staplestat.session import get_target_parallelism
from staplestat.sources import tables
from staplestat.sources.scratch import temporary_table
from staplestat.sources.upsert import PartitionedTable
from staplestat.streaming.runtime import (
    default_buckets,
    start_parquet_append,
    start_foreach_batch,
)

LATEST_CHANGES_SCHEMA = (
    "state string, commodity string, date date, wholesale_price double, previous_date date, "
    "previous_price double, pct_change double"
)
_WHOLESALE_HISTORY_SCHEMA = (
    "state string, commodity string, date date, wholesale_price double"
)

_DAY = list(tables.PANEL_KEY)
_SERIES = list(tables.SERIES_KEY)


def _pivot_first_reports(feed_df: DataFrame) -> DataFrame:
    """Pivot the earliest reports into wide rows. Days whose earliest reports have no price are kept with nulls."""
    prices = [
        F.col(f"{REPORT_COLUMNS[market]}.price").alias(name)
        for market, name in PRICE_COLUMNS.items()
    ]
    daily_prices_df = deduplicate_reports(feed_df, F.min).select(*_DAY, *prices)
    return daily_prices_df.withColumns(
        {"margin_pct": margin(), "year_month": year_month()}
    )


def _get_monthly_table(
    spark: SparkSession, path: str, schema: str, num_buckets: int | None
) -> PartitionedTable:
    table = PartitionedTable(
        spark, path, f"{schema}, year_month string", "year_month", ["commodity"]
    )
    table.start_with(num_buckets or default_buckets(spark))
    return table


def start_margin_panel(
    feed_df: DataFrame,
    output: str,
    interval: str | None = None,
    num_buckets: int | None = None,
) -> list[StreamingQuery]:
    """Start queries that update `live_panel` and quarantine unusable reports.

    A new panel splits each month into `num_buckets` buckets by commodity. A batch rewrites only the affected buckets.
    """
    layout = OutputLayout(output)
    panel_table = _get_monthly_table(
        feed_df.sparkSession, layout.live_panel, tables.WIDE_PRICES, num_buckets
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_table(batch_df) as updates_df:
            panel_table.upsert(updates_df, _DAY, keep=has_any_price())

    return [
        start_foreach_batch(
            _pivot_first_reports(feed_df), upsert_batch, panel_table.path, interval
        ),
        start_parquet_append(
            usable_report_contract().rejected(feed_df),
            layout.unusable_streamed_reports,
            interval,
        ),
    ]


def live_panel(spark: SparkSession, output: str) -> DataFrame:
    """Read the wide panel as of the last batch."""
    return tables.read_or_empty(
        spark, OutputLayout(output).live_panel, tables.WIDE_PRICES
    )


def start_latest_change(
    feed_df: DataFrame,
    output: str,
    interval: str | None = None,
    num_buckets: int | None = None,
) -> list[StreamingQuery]:
    """Start a query that incrementally updates `latest_changes`.

    The two latest days of a series are derived from the two stored days and the batch, unless an earlier report
    with no price retracts one of them. The series history is maintained for that case and only queried then.
    """
    spark = feed_df.sparkSession
    layout = OutputLayout(output)
    latest_table = PartitionedTable(
        spark, layout.latest_changes, LATEST_CHANGES_SCHEMA, None, ["commodity"]
    )
    latest_table.start_with(num_buckets or get_target_parallelism(spark))
    history_table = _get_monthly_table(
        spark, layout.wholesale_history, _WHOLESALE_HISTORY_SCHEMA, num_buckets
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_table(batch_df) as updates_df:
            history_table.upsert(updates_df, _DAY, keep=F.isnotnull("wholesale_price"))
            series_df = updates_df.select(*_SERIES).distinct()
            existing_df = latest_table.current_rows(
                latest_table.partitions_of(series_df)
            ).join(series_df, _SERIES, "left_semi")
            candidates_df = _get_candidate_days(
                existing_df, updates_df, history_table.read()
            )
            with temporary_table(
                series_df.join(_compute_latest_change(candidates_df), _SERIES, "left")
            ) as changes_df:
                latest_table.upsert(changes_df, _SERIES, keep=F.isnotnull("date"))

    wholesale_df = _pivot_first_reports(feed_df.filter(F.col("market") == WHOLESALE))
    return [
        start_foreach_batch(wholesale_df, upsert_batch, latest_table.path, interval)
    ]


def latest_changes(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest wholesale price per state and commodity, with its change from the previous price."""
    return tables.read_or_empty(
        spark, OutputLayout(output).latest_changes, LATEST_CHANGES_SCHEMA
    )


def _get_candidate_days(
    existing_df: DataFrame, updates_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return non-null daily prices that include the latest two for every series in `updates_df`."""
    columns = [*_DAY, "wholesale_price"]
    stored_prices_df = existing_df.select(*columns).union(
        existing_df.select(*_SERIES, "previous_date", "previous_price")
    )
    candidates_df = (
        stored_prices_df.join(updates_df, _DAY, "left_anti")
        .unionByName(updates_df.select(*columns))
        .dropna()
    )
    retracted_df = stored_prices_df.join(
        updates_df.filter(F.isnull("wholesale_price")), _DAY, "left_semi"
    )
    if retracted_df.isEmpty():
        return candidates_df
    return candidates_df.unionByName(
        history_df.join(retracted_df, _SERIES, "left_semi").select(*columns)
    ).distinct()


def _compute_latest_change(daily_prices_df: DataFrame) -> DataFrame:
    date_desc_window = Window.partitionBy(*_SERIES).orderBy(F.desc("date"))
    ranked_df = daily_prices_df.withColumns(
        {
            "previous_date": F.lead("date").over(date_desc_window),
            "previous_price": F.lead("wholesale_price").over(date_desc_window),
            "age": F.row_number().over(date_desc_window),
        }
    )
    latest_df = ranked_df.filter("age = 1").drop("age")
    return latest_df.withColumn(
        "pct_change", relative_change("wholesale_price", "previous_price")
    )
