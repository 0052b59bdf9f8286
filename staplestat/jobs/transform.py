"""Transform a raw table into the cleaned long table, the wide panel and a data quality report."""

import logging
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staplestat.jobs.layout import OutputLayout
from staplestat.operators import quality
from staplestat.operators.cleaning import cleaning_contract, load_order_columns
from staplestat.operators.contracts import (
    VIOLATIONS_COLUMN,
    long_contract,
    wide_contract,
)
from staplestat.operators.outliers import PRICE_GROUP
from staplestat.operators.routing import RoutedRows, route_raw_rows
from staplestat.session import run_concurrently
from staplestat.sources import failures, tables
from staplestat.sources.documents import record, write_document
from staplestat.sources.run_log import logged_run
from staplestat.sources.scratch import materialize_with_metrics, temporary_folder

# Partition columns that incremental and streaming ingestion add to the raw table.
_RAW_PARTITION_COLUMNS = ("load_run", "shard", "batch")

logger = logging.getLogger(__name__)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw table with its stored schema, so that its contract can validate the columns and types."""
    return spark.read.parquet(path).drop(*_RAW_PARTITION_COLUMNS)


def quarantine_invalid_rows(
    raw: DataFrame, registry: DataFrame, path: str
) -> DataFrame:
    """Write invalid raw rows to `path` with all their columns and rejection reasons, and return that table."""
    rejected = cleaning_contract(raw, registry).rejected(raw)
    tables.overwrite(rejected, path)
    return raw.sparkSession.read.schema(rejected.schema).parquet(path)


def validate_raw_rows(
    raw: DataFrame, registry: DataFrame, report_path: str | None = None
) -> None:
    """Raise `RejectedInputError` if any raw row violates the cleaning contract."""
    failures.raise_on_failures(
        "transform",
        [failures.from_rejected_rows(cleaning_contract(raw, registry).rejected(raw))],
        report_path,
    )


def run_transform(
    spark: SparkSession,
    raw_path: str,
    registry_path: str,
    output: str,
    strict: bool = False,
    report_path: str | None = None,
) -> DataFrame:
    """Overwrite the long and wide tables under `output` and return the wide table.

    Invalid rows are quarantined. With `strict`, they are written to `report_path` and fail the job instead. A schema
    mismatch always fails the job. Neither table is overwritten until both have passed contract validation.
    """
    layout = OutputLayout(output)
    raw = read_raw(spark, raw_path)
    registry = tables.read(spark, registry_path, tables.SOURCE_REGISTRY)
    contract = cleaning_contract(raw, registry)
    if contract.schema_problems(raw):
        contract.enforce(raw)

    inputs = {
        str(raw_path): contract.schema,
        str(registry_path): tables.SOURCE_REGISTRY,
    }
    outputs = {layout.long: tables.LONG_PRICES, layout.wide: tables.WIDE_PRICES}
    with temporary_folder(spark, "transform") as scratch_dir:
        get_routed_rows = cache(
            lambda: route_raw_rows(
                tables.spread(raw, *load_order_columns(raw)), registry, scratch_dir
            )
        )
        if strict:
            failures.raise_on_failures(
                "transform",
                [failures.from_rejected_rows(get_routed_rows().rejected)],
                report_path,
            )
        with logged_run(spark, layout.run_log, "transform", inputs, outputs):
            _validate_and_publish(get_routed_rows(), registry, layout)
    logger.info(
        "Dropped %(invalid)d invalid rows and %(duplicates)d duplicates",
        get_routed_rows().dropped_rows,
    )
    return tables.read(spark, layout.wide, tables.WIDE_PRICES)


def _profile_and_validate(long_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute `quality_by_group` for the long table and validate its contract in the same pass. Raise on violations."""
    contract = long_contract(registry)
    profiles_by_violation = quality.quality_by_group(
        contract.judged(long_df), [*PRICE_GROUP, VIOLATIONS_COLUMN]
    )
    profiles, metrics = materialize_with_metrics(
        profiles_by_violation, n_broken=F.count_if(F.col(VIOLATIONS_COLUMN) != "")
    )
    if metrics["n_broken"] or contract.schema_problems(long_df):
        contract.enforce(long_df)
    return profiles.drop(VIOLATIONS_COLUMN)


def _validate_and_publish(
    routed: RoutedRows, registry: DataFrame, layout: OutputLayout
) -> None:
    """Validate the long and wide tables before writing any output."""
    spark = registry.sparkSession
    wide_df = routed.wide()
    wide_totals = Observation()

    def build_and_validate_long() -> tuple[DataFrame, DataFrame]:
        long_df = routed.long()
        return long_df, _profile_and_validate(long_df, registry)

    (long_df, profiles), _ = run_concurrently(
        spark, build_and_validate_long, lambda: wide_contract().enforce(wide_df)
    )
    long_totals, *_ = run_concurrently(
        spark,
        lambda: record(quality.long_totals(long_df, profiles)),
        lambda: tables.overwrite(long_df, layout.long),
        lambda: tables.overwrite(
            wide_df.observe(wide_totals, *quality.wide_counts()), layout.wide
        ),
        lambda: tables.overwrite(routed.rejected, layout.invalid_raw_rows),
    )
    report = {
        "dropped_rows": routed.dropped_rows,
        "rule_failures": routed.rule_failures,
        "long_table": long_totals,
        "wide_table": wide_totals.get,
        "per_commodity_market": profiles.orderBy("commodity", "market"),
    }
    write_document(spark, layout.quality_report, report)
