"""Outlier detection using Tukey fences. Prices are entered manually and can have misplaced decimal points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplestat.functions.prices import nan_to_null
from staplestat.operators.joins import attach, combine_single_rows
from staplestat.operators.panel import (
    PRICE_COLUMNS,
    margins,
    pivot_wide,
    unpivot_markets,
)
from staplestat.operators.quantiles import approximate_quantiles, exact_quantiles
from staplestat.session import run_concurrently

# Interquartile range (IQR) multiplier for the fences, large enough to avoid flagging real price spikes.
FENCE_FACTOR = 3.0

PRICE_GROUP = ("commodity", "market")
QUARTILES = {"q1": 0.25, "q3": 0.75}


def with_fences(quartiles_df: DataFrame, k: float) -> DataFrame:
    """Add `low_fence` and `high_fence`, `k` interquartile ranges beyond `q1` and `q3`."""
    offset = float(k) * (F.col("q3") - F.col("q1"))
    return quartiles_df.withColumns(
        {"low_fence": F.col("q1") - offset, "high_fence": F.col("q3") + offset}
    )


def is_outside_fences(
    value_col: str, low_col: str = "low_fence", high_col: str = "high_fence"
) -> Column:
    """Return whether the value is strictly outside the fences, or false if the value or fences are missing."""
    value = nan_to_null(value_col)
    return F.coalesce(
        (value < F.col(low_col)) | (value > F.col(high_col)), F.lit(False)
    )


def fences(
    prices_df: DataFrame,
    by: Sequence[str] = PRICE_GROUP,
    value_col: str = "price",
    k: float = FENCE_FACTOR,
    exact: bool = True,
) -> DataFrame:
    """Compute `n`, `q1`, `q3`, `low_fence` and `high_fence` for each group with at least one price."""
    quantile_fn = exact_quantiles if exact else approximate_quantiles
    return with_fences(
        quantile_fn(prices_df.select(*by, value_col), by, value_col, QUARTILES).filter(
            "n > 0"
        ),
        k,
    )


def count_beyond_fences(
    prices_df: DataFrame,
    fences_df: DataFrame,
    by: Sequence[str] = PRICE_GROUP,
    value_col: str = "price",
) -> DataFrame:
    """Return the fences with `n_low` and `n_high`, the exact counts of prices strictly below and above them."""
    price = nan_to_null(value_col)
    return (
        attach(
            prices_df.select(*by, value_col).filter(price.isNotNull()), fences_df, by
        )
        .groupBy(*fences_df.columns)
        .agg(
            F.count_if(price < F.col("low_fence")).alias("n_low"),
            F.count_if(price > F.col("high_fence")).alias("n_high"),
        )
    )


def flag_outliers(
    prices_df: DataFrame,
    by: Sequence[str] = PRICE_GROUP,
    value_col: str = "price",
    k: float = FENCE_FACTOR,
) -> DataFrame:
    """Add a `price_outlier` flag for prices outside their group's fences."""
    fences_df = fences(prices_df, by, value_col, k).select(
        *by, "low_fence", "high_fence"
    )
    return attach(prices_df, fences_df, by).select(
        *prices_df.columns, is_outside_fences(value_col).alias("price_outlier")
    )


def repivot_without_outliers(long_df: DataFrame) -> DataFrame:
    """Drop flagged prices and pivot to the wide panel, keeping the other market's price for the same day."""
    return pivot_wide(long_df.filter(~F.col("price_outlier")))


def margins_with_outlier_flag(
    panel_df: DataFrame, k: float = FENCE_FACTOR
) -> DataFrame:
    """Compute the panel's margins, setting `has_outlier` where either price is an outlier for its commodity."""
    fence_cols = [
        F.max(F.when(F.col("market") == market, F.col(f"{bound}_fence"))).alias(
            f"{name}_{bound}"
        )
        for market, name in PRICE_COLUMNS.items()
        for bound in ("low", "high")
    ]
    fences_df = (
        fences(unpivot_markets(panel_df), k=k).groupBy("commodity").agg(*fence_cols)
    )
    retail_outlier, wholesale_outlier = (
        is_outside_fences(name, f"{name}_low", f"{name}_high")
        for name in PRICE_COLUMNS.values()
    )
    margins_df = margins(panel_df)
    return attach(margins_df, fences_df, ["commodity"]).select(
        *margins_df.columns, (retail_outlier | wholesale_outlier).alias("has_outlier")
    )


def median_shift(main_df: DataFrame, trimmed_df: DataFrame) -> DataFrame:
    """Combine the `median_main` and `median_without_outliers` summaries into one row and add their difference."""
    delta = F.col("median_without_outliers") - F.col("median_main")
    return combine_single_rows([main_df, trimmed_df]).withColumn("delta_vs_main", delta)


def outlier_sensitivity(panel_df: DataFrame, k: float = FENCE_FACTOR) -> DataFrame:
    """Return one row containing the median margin with and without outlier prices, and the difference."""

    def compute_median(df: DataFrame, label: str) -> DataFrame:
        median_df = exact_quantiles(
            df.select("margin_pct"), [], "margin_pct", {f"median_{label}": 0.5}
        )
        return median_df.withColumnRenamed("n", f"n_{label}")

    median_dfs = run_concurrently(
        panel_df.sparkSession,
        lambda: compute_median(margins(panel_df), "main"),
        lambda: compute_median(
            margins_with_outlier_flag(panel_df, k).filter("not has_outlier"),
            "without_outliers",
        ),
    )
    return median_shift(*median_dfs)
