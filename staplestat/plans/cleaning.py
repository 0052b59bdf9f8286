"""Validation, cleaning and data quality queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.jobs.layout import OutputLayout
from staplestat.jobs.transform import quarantine_invalid_rows, read_raw, run_transform
from staplestat.operators import cleaning, contracts, outliers, panel, quality, series
from staplestat.operators.feed import validate_append
from staplestat.plans.inputs import load_panel, load_raw_and_registry, load_registry
from staplestat.sources import tables
from staplestat.sources.scratch import new_folder, stage


def _load_deduplicated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.deduplicate_valid_prices(*load_raw_and_registry(spark, data_dir))


def _load_flagged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_long(
        *load_raw_and_registry(spark, data_dir), with_details=False
    )


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for nulls and approximate distinct count."""
    raw = tables.load(spark, data_dir, "raw_prices").drop("row_id")
    return quality.raw_profile(raw, raw.columns)


def validate_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each rule of the raw data contract."""
    raw = read_raw(spark, tables.location(data_dir, "raw_prices"))
    return contracts.raw_contract(load_registry(spark, data_dir)).report(raw)


def raw_failure_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw rows and return each rule violation with the offending value."""
    path = OutputLayout(new_folder(spark, "validation")).invalid_raw_rows
    quarantined = quarantine_invalid_rows(*load_raw_and_registry(spark, data_dir), path)
    return quarantined.select("row_id", F.inline("reasons"), "source_dataset_id")


def validate_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the typed feed records that violate each rule for long-format price rows."""
    return contracts.typed_rows_contract().report(
        spark.read.parquet(tables.location(data_dir, "price_feed"))
    )


def validate_wide(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the rows that would violate each rule of the wide contract if the feed were appended to the panel."""
    existing, feed = (
        spark.read.parquet(tables.location(data_dir, name))
        for name in ("price_panel", "price_feed")
    )
    return validate_append(existing, feed, strict).drop("example")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate unparsed raw rows, keeping the first loaded row per key and counting the dropped duplicates."""
    columns = ["row_id", *tables.LONG_KEY, "price", "unit", "source_dataset_id"]
    raw, _ = load_raw_and_registry(spark, data_dir)
    return cleaning.deduplicate(raw.select(*columns), tables.LONG_KEY, ["row_id"])


def clean_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean long table: one typed row per key, with missing and outlier flags and the unit price."""
    return cleaning.clean_long(*load_raw_and_registry(spark, data_dir))


def pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide panel directly from the raw rows, without persisting intermediate results."""
    return panel.pivot_wide(_load_deduplicated_prices(spark, data_dir))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and fences used to flag outliers, and count the prices beyond each fence."""
    prices = stage(
        _load_deduplicated_prices(spark, data_dir).select(
            *outliers.PRICE_GROUP, "price"
        )
    )
    return outliers.count_beyond_fences(prices, outliers.fences(prices))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outlier fences from approximate quartiles, with an exact count of the panel prices outside them."""
    prices = panel.unpivot_markets(load_panel(spark, data_dir))
    outlier_counts = outliers.count_beyond_fences(
        prices, outliers.fences(prices, exact=False)
    )
    return outlier_counts.withColumn(
        "n_outliers", F.col("n_low") + F.col("n_high")
    ).drop("n_low", "n_high")


def repivot_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the wide panel, dropping outlier prices instead of flagging them."""
    return outliers.repivot_without_outliers(_load_flagged_prices(spark, data_dir))


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each dataset's raw row count by cleaning outcome, so that no rows are dropped silently."""
    return cleaning.reconcile_rows(*load_raw_and_registry(spark, data_dir))


def unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the units used per commodity and market, to check that dividing wholesale prices by 100 is safe."""
    return quality.unit_audit(_load_deduplicated_prices(spark, data_dir))


def quality_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing prices, outliers and price ranges per commodity and market."""
    return quality.quality_by_group(_load_flagged_prices(spark, data_dir))


def quality_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, cardinalities, date range and flag totals of the clean long table."""
    return quality.long_totals(_load_flagged_prices(spark, data_dir))


def quality_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel rows with a missing retail or wholesale price."""
    return quality.wide_totals(load_panel(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting coverage per state and commodity over the days on which the state existed."""
    return series.series_coverage(
        load_panel(spark, data_dir), tables.load(spark, data_dir, "state_register")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges with no reported price for each state, commodity and market."""
    return series.reporting_gaps(load_panel(spark, data_dir))


def job_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job with a new output directory and return the wide table it writes."""
    input_paths = (
        tables.location(data_dir, name) for name in ("raw_prices", "source_registry")
    )
    return run_transform(spark, *input_paths, new_folder(spark, "transform"))
