"""Date ranges per commodity, such as government orders. Bounds are inclusive; a null end date means open-ended."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staplestat.operators.joins import materialize_lookup


def filter_valid_periods(periods: DataFrame) -> DataFrame:
    """Keep periods that have a commodity and a start date, and do not end before they start."""
    has_valid_end = F.isnull("end_date") | (F.col("end_date") >= F.col("start_date"))
    return periods.filter(
        F.isnotnull("commodity") & F.isnotnull("start_date") & has_valid_end
    )


def merge_overlaps(periods: DataFrame) -> DataFrame:
    """Merge overlapping periods into disjoint intervals, replacing null end dates with the maximum date."""
    end = F.coalesce("end_date", F.lit(datetime.date.max))
    # Deduplicate by start date, so the window size is bounded by the date range however many periods repeat.
    deduped = (
        filter_valid_periods(periods)
        .groupBy("commodity", "start_date")
        .agg(F.max(end).alias("end_date"))
    )
    window = Window.partitionBy("commodity").orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = F.coalesce(F.col("start_date") > prev_max_end, F.lit(True))
    return (
        deduped.withColumn("opens_stretch", is_new_interval)
        .withColumn("stretch", F.count_if("opens_stretch").over(window))
        .groupBy("commodity", "stretch")
        .agg(
            F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
        )
        .drop("stretch")
    )


def with_in_period_flag(
    rows: DataFrame, periods: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose `date` falls within any period for their commodity, without duplicating rows."""
    intervals = materialize_lookup(
        merge_overlaps(periods).toDF("_commodity", "_start", "_end")
    )
    in_period = (F.col("commodity") == F.col("_commodity")) & F.col("date").between(
        F.col("_start"), F.col("_end")
    )
    return rows.join(intervals, in_period, "left").select(
        *rows.columns, F.isnotnull("_start").alias(flag_col)
    )
