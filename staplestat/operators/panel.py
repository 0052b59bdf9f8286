"""The wide panel: one row per state, commodity and day, with retail and wholesale unit prices and their margin."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplestat.functions.prices import (
    RETAIL,
    WHOLESALE,
    is_present,
    margin,
    nan_to_null,
)
from staplestat.sources.tables import PANEL_KEY

PRICE_COLUMNS = {RETAIL: "retail_price", WHOLESALE: "wholesale_price"}


def has_any_price() -> Column:
    """Return true for panel rows with a retail or a wholesale price."""
    return is_present("retail_price") | is_present("wholesale_price")


def has_both_prices() -> Column:
    """Return true for panel rows with both prices. A price of zero counts as present."""
    return is_present("retail_price") & is_present("wholesale_price")


def has_positive_prices() -> Column:
    """Return true for panel rows where both prices are positive, as required for ratios and log scales."""
    return (
        has_both_prices() & (F.col("retail_price") > 0) & (F.col("wholesale_price") > 0)
    )


def with_margin(panel: DataFrame) -> DataFrame:
    """Replace NaN prices with null and derive `margin_pct` from the prices, keeping all rows."""
    prices = {name: nan_to_null(name) for name in PRICE_COLUMNS.values()}
    return panel.withColumns({**prices, "margin_pct": margin()})


def price_pairs(panel: DataFrame) -> DataFrame:
    """Filter the panel to rows that have both prices."""
    return panel.filter(has_both_prices())


def margins(panel: DataFrame) -> DataFrame:
    """Filter the panel to rows where the margin is defined and add `margin_pct`."""
    return (
        price_pairs(panel)
        .filter(F.col("wholesale_price") != 0)
        .withColumn("margin_pct", margin())
    )


def pivot_wide(
    long_df: DataFrame, value: str = "price_normalized", order_by: Sequence[str] = ()
) -> DataFrame:
    """Pivot each day's retail and wholesale rows into one row, keeping days with at least one price.

    If a day can have several rows per market, pass `order_by`; the first one with a price is used.
    """

    def aggregate_price(market: str) -> Column:
        in_market = F.col("market") == market
        if order_by:
            return F.min_by(value, F.when(in_market, F.struct(*order_by)))
        return F.max(F.when(in_market, F.col(value)))

    valid_rows = long_df.filter(
        is_present(value) & F.col("market").isin(*PRICE_COLUMNS)
    )
    price_aggs = [
        aggregate_price(market).alias(name) for market, name in PRICE_COLUMNS.items()
    ]
    return (
        valid_rows.groupBy(*PANEL_KEY)
        .agg(*price_aggs)
        .withColumn("margin_pct", margin())
    )


def unpivot_markets(panel: DataFrame) -> DataFrame:
    """Unpivot the panel to one row per non-missing price, with its `market`. The inverse of `pivot_wide`."""
    # Unlike `unpivot`, a generator preserves Spark's output partitioning information.
    structs = [
        F.struct(F.lit(market).alias("market"), F.col(c).alias("price"))
        for market, c in PRICE_COLUMNS.items()
    ]
    unpivoted = panel.select(*PANEL_KEY, F.inline(F.array(*structs)))
    return unpivoted.filter(is_present("price"))


def panel_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two panels, returning the 'added', 'removed' and 'revised' rows with their old and new prices."""
    prices = F.struct(
        *[F.col(name).alias(market.lower()) for market, name in PRICE_COLUMNS.items()]
    )
    old, new = (
        df.select(*PANEL_KEY, prices.alias(version))
        for df, version in ((before, "old"), (after, "new"))
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("revised")
    )
    price_cols = [
        F.col(version)[m].alias(f"{version}_{m}")
        for version in ("old", "new")
        for m in map(str.lower, PRICE_COLUMNS)
    ]
    changed_rows = old.join(new, list(PANEL_KEY), "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return changed_rows.select(*PANEL_KEY, change_type.alias("change"), *price_cols)
