"""Data quality profiles of the raw, long and wide tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplestat.functions.prices import is_present
from staplestat.operators.joins import attach
from staplestat.operators.outliers import PRICE_GROUP
from staplestat.operators.panel import has_both_prices
from staplestat.operators.quantiles import exact_quantiles
from staplestat.sources.scratch import materialize

# 2^15 registers per HyperLogLog sketch give a standard error of about 0.6%.
_SKETCH_BITS = 15


def raw_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with exact row and null counts and an approximate distinct count."""

    def profile_column(name: str):
        # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_null"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    return df.agg(F.array(*map(profile_column, columns)).alias("profiles")).select(
        F.inline("profiles")
    )


def quality_by_group(long_df: DataFrame, by: Sequence[str] = PRICE_GROUP) -> DataFrame:
    """Summarize missing prices, outliers and the range of quoted prices per commodity and market."""
    profile = long_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count_if("price_missing").alias("n_missing"),
        F.count_if("price_outlier").alias("n_outliers"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        F.avg("price").alias("price_mean"),
    )
    return profile.withColumn("missing_rate", F.col("n_missing") / F.col("n_rows"))


def long_totals(long_df: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Summarize the long table in one row: row count, exact cardinalities, date range and flag totals.

    A single non-distinct aggregation encodes each state's dates as 64-day bitmaps, so each task shuffles only a few
    rows regardless of how the input is distributed. Commodities are counted separately, from `profiles` (the table's
    stored `quality_by_group` output) if provided.
    """
    day = F.unix_date("date")
    flags = dict(
        total_rows=F.lit(True),
        total_missing_price="price_missing",
        total_outliers_flagged="price_outlier",
    )
    bitmaps = long_df.groupBy("state", F.shiftright(day, 6).alias("stretch")).agg(
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), day.bitwiseAND(63))
        ).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *[F.count_if(flag).alias(name) for name, flag in flags.items()],
    )
    # Count each 64-day bucket's distinct dates across all states only once, on the row of its first state.
    window = Window.partitionBy("stretch")
    is_first_state = F.col("state").eqNullSafe(F.min("state").over(window))
    counts = bitmaps.withColumn(
        "distinct_dates",
        F.when(is_first_state, F.bit_count(F.bit_or("days").over(window))),
    )
    n_dates, n_rows, *n_flagged = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("distinct_dates", *flags)
    )
    n_states = F.count_distinct("state").alias("distinct_states")
    n_commodities = (
        (long_df if profiles is None else profiles)
        .agg(F.count_distinct("commodity"))
        .scalar()
    )
    date_range = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    return counts.agg(
        n_rows,
        n_states,
        n_commodities.alias("distinct_commodities"),
        n_dates,
        *date_range,
        *n_flagged,
    )


def wide_counts() -> list[Column]:
    """Return the aggregate expressions used by `wide_totals`."""
    return [
        F.count("*").alias("total_rows"),
        F.count_if(~is_present("retail_price")).alias("rows_missing_retail"),
        F.count_if(~is_present("wholesale_price")).alias("rows_missing_wholesale"),
        F.count_if(has_both_prices()).alias("rows_with_both_prices"),
    ]


def wide_totals(panel: DataFrame) -> DataFrame:
    """Return one row with the counts of panel rows that lack a retail price, lack a wholesale price, or have both."""
    return panel.agg(*wide_counts())


def unit_audit(valid_rows: DataFrame) -> DataFrame:
    """List the units quoted for each commodity and market, with their share of rows and median price.

    Prices are normalized by market alone, which is only safe while a single unit (flagged `is_usual`) dominates.
    """
    by = [*PRICE_GROUP, "unit"]
    prices = materialize(valid_rows.select(*by, "price"))
    unit_stats = exact_quantiles(
        prices, by, "price", {"median_price": 0.5}, [F.count("*").alias("n_rows")]
    )
    unit_stats = materialize(unit_stats)
    frequency_desc = F.struct((-F.col("n_rows")).alias("fewer_rows"), "unit")
    group_stats = unit_stats.groupBy(*PRICE_GROUP).agg(
        F.sum("n_rows").alias("group_rows"),
        F.min_by("unit", frequency_desc).alias("usual_unit"),
    )
    return attach(unit_stats, group_stats, PRICE_GROUP).select(
        *by,
        "n_rows",
        (F.col("n_rows") / F.col("group_rows")).alias("share"),
        "median_price",
        F.col("unit").eqNullSafe(F.col("usual_unit")).alias("is_usual"),
    )
