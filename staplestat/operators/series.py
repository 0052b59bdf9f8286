"""Operators on the daily time series of each state and commodity.

A series has at most one row per day, so window partitions are bounded by the date range, regardless of panel size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staplestat.functions.prices import is_present, relative_change
from staplestat.operators.joins import attach
from staplestat.operators.panel import has_both_prices, unpivot_markets
from staplestat.sources.tables import PANEL_KEY, SERIES_KEY


def _with_lag(
    df: DataFrame, series_key: list[str], lag_cols: dict[str, str]
) -> DataFrame:
    """Add `previous_date` and the `lag_cols` (output name to source column), dropping each series' first row."""
    # The leading hash lets the sort distinguish series without comparing their string keys.
    window = Window.partitionBy(F.hash(*series_key), *series_key).orderBy("date")
    lagged = {
        name: F.lag(source).over(window)
        for name, source in {"previous_date": "date", **lag_cols}.items()
    }
    return df.withColumns(lagged).filter(F.isnotnull("previous_date"))


def price_changes(panel: DataFrame, price: str = "wholesale_price") -> DataFrame:
    """Compute the relative change between consecutive non-missing prices, regardless of the days between them."""
    prices = panel.filter(is_present(price)).select(*PANEL_KEY, price)
    lagged = _with_lag(prices, list(SERIES_KEY), {"previous_price": price})
    return lagged.withColumn("pct_change", relative_change(price, "previous_price"))


def reporting_gaps(panel: DataFrame) -> DataFrame:
    """Find each run of days without a price between two reported days, per state, commodity and market."""
    series_key = [*SERIES_KEY, "market"]
    lagged = _with_lag(
        unpivot_markets(panel).select(*series_key, "date"), series_key, {}
    )
    return lagged.select(
        *series_key,
        F.date_add("previous_date", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "previous_date") - 1).cast("long").alias("gap_days"),
    ).filter("gap_days > 0")


def series_coverage(panel: DataFrame, state_register: DataFrame) -> DataFrame:
    """Compute the fraction of expected days on which each series has both prices.

    Expected days are the overlap of the panel's date range and the state's validity period, so a border change
    does not reduce coverage. States missing from the register get null expected days and coverage.
    """
    date_range = panel.agg(
        F.min("date").alias("panel_start"), F.max("date").alias("panel_end")
    )
    expected_ranges = attach(state_register, date_range, []).select(
        "state",
        F.greatest("valid_from", "panel_start").alias("due_from"),
        F.least("valid_to", "panel_end").alias("due_to"),
    )
    is_expected = F.col("date").between(F.col("due_from"), F.col("due_to"))
    overlap_days = F.datediff("due_to", "due_from") + 1
    expected_days = F.when(overlap_days < 0, 0).otherwise(overlap_days).cast("long")
    return (
        panel.join(expected_ranges, "state", "left")
        .groupBy(*SERIES_KEY, "due_from", "due_to")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_if(~is_present("retail_price")).alias("missing_retail"),
            F.count_if(~is_present("wholesale_price")).alias("missing_wholesale"),
            expected_days.alias("expected_days"),
            F.try_divide(
                F.count_if(is_expected & has_both_prices()), expected_days
            ).alias("coverage"),
        )
        .drop("due_from", "due_to")
    )
