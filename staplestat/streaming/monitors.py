"""Streaming monitors for the feed and run log: daily feed quality, outlier alerts and job status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staplestat.functions.prices import is_present, utc_day
from staplestat.jobs.layout import OutputLayout
from staplestat.operators import lineage
from staplestat.operators.contracts import usable_report_contract
from staplestat.operators.feed import usable_reports
from staplestat.operators.joins import materialize_lookup
from staplestat.operators.outliers import PRICE_GROUP, fences, is_outside_fences
from staplestat.operators.panel import unpivot_markets
from staplestat.session import get_target_parallelism
from staplestat.sources import run_log, tables
from staplestat.sources.scratch import temporary_table
from staplestat.sources.upsert import PartitionedTable
from staplestat.streaming.runtime import (
    start_parquet_append,
    start_foreach_batch,
    deduplicate_stream,
)

FEED_QUALITY_SCHEMA = (
    "received_day date, n_rows bigint, n_reports bigint, n_unusable bigint, n_missing bigint, n_late bigint, "
    "max_delay_days bigint"
)
_REPORT_COUNT_COLUMNS = ("n_reports", "n_unusable", "n_missing", "n_late")
OUTLIER_ALERTS_SCHEMA = (
    "report_id bigint, date date, state string, commodity string, market string, price_normalized double, "
    "low_fence double, high_fence double"
)
JOB_STATUS_SCHEMA = (
    "job_name string, last_line bigint, last_event_type string, last_complete_line bigint, "
    "last_complete_run_id string, n_complete_events bigint"
)


def start_quality_monitor(
    feed_df: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start a query that incrementally updates `feed_quality`.

    A single stateful aggregation tracks each report and counts each day's rows under a null report ID, so duplicates
    are combined before the shuffle. Each micro-batch adds only previously unseen reports to the stored daily totals.
    Each day records the last batch applied to it, which makes replays idempotent.
    """
    received_day = utc_day("received_at")
    is_usable = F.col("is_valid")
    delay_days = F.datediff(received_day, "date").cast("long")
    validated_df = (
        usable_report_contract()
        .with_verdict(feed_df)
        .withColumn("batch_time", F.current_timestamp())
    )
    exploded_df = validated_df.withColumn(
        "report_id", F.explode(F.array("report_id", F.lit(None)))
    )
    report_state_df = exploded_df.groupBy(
        received_day.alias("received_day"), "report_id"
    ).agg(
        F.count("*").alias("n_rows"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        F.max(~is_usable).alias("is_unusable"),
        F.max(is_usable & ~is_present("price")).alias("is_missing"),
        F.max(F.when(is_usable & (delay_days > 0), delay_days)).alias("delay_days"),
    )
    table = PartitionedTable(
        feed_df.sparkSession,
        OutputLayout(output).feed_quality,
        f"{FEED_QUALITY_SCHEMA}, last_batch bigint, year int",
        "year",
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(
            _aggregate_daily_totals(_compute_daily_contributions(batch_df, batch_id))
        ) as updates_df:
            existing_df = table.current_rows(table.partitions_of(updates_df))
            pending_df = updates_df.join(
                existing_df.filter(F.col("last_batch") >= batch_id),
                "received_day",
                "left_anti",
            )
            table.replace_partitions(
                table.partitions_of(updates_df),
                _aggregate_daily_totals(existing_df.unionByName(pending_df)),
            )

    return [start_foreach_batch(report_state_df, merge_batch, table.path, interval)]


def _compute_daily_contributions(
    report_state_df: DataFrame, batch_id: int
) -> DataFrame:
    """Map each updated state row to its daily contribution: an updated row total or one new report."""
    is_report = F.isnotnull("report_id")
    flags = (
        F.lit(True),
        F.col("is_unusable"),
        F.col("is_missing"),
        F.isnotnull("delay_days"),
    )
    return report_state_df.filter(~is_report | F.col("is_new")).select(
        "received_day",
        F.when(~is_report, F.col("n_rows")).alias("n_rows"),
        *[
            (is_report & flag).cast("long").alias(name)
            for name, flag in zip(_REPORT_COUNT_COLUMNS, flags)
        ],
        F.coalesce(F.when(is_report, F.col("delay_days")), F.lit(0)).alias(
            "max_delay_days"
        ),
        F.lit(batch_id).cast("long").alias("last_batch"),
    )


def _aggregate_daily_totals(contributions_df: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _REPORT_COUNT_COLUMNS]
    maxima = [
        F.max(name).alias(name) for name in ("n_rows", "max_delay_days", "last_batch")
    ]
    return (
        contributions_df.groupBy("received_day")
        .agg(*sums, *maxima)
        .withColumn("year", F.year("received_day"))
    )


def feed_quality(spark: SparkSession, output: str) -> DataFrame:
    """Read counts of rows and of distinct, unusable, missing-price and late reports per UTC arrival day."""
    return tables.read_or_empty(
        spark, OutputLayout(output).feed_quality, FEED_QUALITY_SCHEMA
    )


def start_outlier_alerts(
    feed_df: DataFrame, history_df: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append outlier reports to `outlier_alerts`, using fences computed from the `history_df` panel at startup.

    Deduplication runs after the filter, so the state store holds only the IDs that triggered an alert.
    """
    fences_df = materialize_lookup(
        fences(unpivot_markets(history_df)).select(
            *PRICE_GROUP, "low_fence", "high_fence"
        )
    )
    outliers_df = (
        usable_reports(feed_df)
        .join(fences_df, list(PRICE_GROUP))
        .filter(is_outside_fences("price_normalized"))
    )
    alerts_df = deduplicate_stream(
        outliers_df.select(*tables.column_names(OUTLIER_ALERTS_SCHEMA)), "report_id"
    )
    return [
        start_parquet_append(alerts_df, OutputLayout(output).outlier_alerts, interval)
    ]


def outlier_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts, one row per report whose unit price fell outside its commodity's outlier fences."""
    return tables.read_or_empty(
        spark, OutputLayout(output).outlier_alerts, OUTLIER_ALERTS_SCHEMA
    )


def _get_status_table(spark: SparkSession, output: str) -> PartitionedTable:
    return PartitionedTable(
        spark, OutputLayout(output).job_status, JOB_STATUS_SCHEMA, None, ["job_name"]
    )


def start_job_status(
    log_lines_df: DataFrame,
    output: str,
    interval: str | None = None,
    num_buckets: int | None = None,
) -> list[StreamingQuery]:
    """Start a query that updates `job_status` from a stream of numbered log lines, skipping malformed ones."""
    table = _get_status_table(log_lines_df.sparkSession, output)
    table.start_with(num_buckets or get_target_parallelism(log_lines_df.sparkSession))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_table(batch_df) as updates_df:
            table.upsert(updates_df, ["job_name"])

    return [
        start_foreach_batch(
            lineage.job_status(run_log.events(log_lines_df)),
            upsert_batch,
            table.path,
            interval,
        )
    ]


def job_status(spark: SparkSession, output: str) -> DataFrame:
    """Read each job's last event, last completed run and completion count, as of the last batch."""
    return _get_status_table(spark, output).read()
