"""Wholesale-to-retail price pass-through, with a test for asymmetry between price rises and falls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplestat.functions.prices import month_number, relative_change
from staplestat.functions.tails import t_two_sided
from staplestat.operators.panel import PRICE_COLUMNS, has_positive_prices
from staplestat.operators.quantiles import array_quantile
from staplestat.operators.ranking import with_false_discovery_control
from staplestat.sources.tables import SERIES_KEY

# Wholesale changes and residual sums of squares below these thresholds are treated as rounding noise.
MIN_CHANGE = 1e-9
_EXACT_FIT_TOLERANCE = 1e-12


def monthly_changes(panel: DataFrame) -> DataFrame:
    """Compute the relative `retail_change` and `wholesale_change` in median prices per series and `month`.

    Only days where both prices are positive are used, and each month is compared with the previous month that has
    such days. Series size is bounded by the date range, so each series is processed in one task and downstream
    per-series operations need no further shuffle.
    """
    price_cols = list(PRICE_COLUMNS.values())
    daily = panel.filter(has_positive_prices()).select(
        *SERIES_KEY, month_number().alias("month"), *price_cols
    )
    sorted_prices = [F.sort_array(F.collect_list(c)).alias(c) for c in price_cols]
    monthly = (
        daily.repartition(*SERIES_KEY).groupBy(*SERIES_KEY, "month").agg(*sorted_prices)
    )
    medians = monthly.withColumns({c: array_quantile(c, 0.5) for c in price_cols})
    window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    changes = [
        relative_change(c, F.lag(c).over(window)).alias(c.replace("price", "change"))
        for c in price_cols
    ]
    return medians.select(*SERIES_KEY, "month", *changes).dropna()


def pass_through(panel: DataFrame) -> DataFrame:
    """Estimate the pass-through rates of wholesale rises and falls per series, and test whether they differ.

    Only series with both a rise and a fall are returned. The rates are the slopes of regressions through the origin
    on `monthly_changes`. `p_value` comes from a t-test with residuals pooled over both directions; it is null if
    there are no residual degrees of freedom or the fit is exact. `p_value_bh` is adjusted across all series.
    """
    retail, wholesale, is_rise = map(
        F.col, ("retail_change", "wholesale_change", "is_rise")
    )
    changes = (
        monthly_changes(panel)
        .filter(F.abs(wholesale) > MIN_CHANGE)
        .withColumn("is_rise", wholesale > 0)
    )
    window = Window.partitionBy(*SERIES_KEY, "is_rise")
    sum_sq = F.sum(wholesale * wholesale).over(window)
    fitted = changes.withColumns(
        {"variation": sum_sq, "slope": F.sum(retail * wholesale).over(window) / sum_sq}
    )

    def pivot_by_direction(name: str) -> tuple[Column, Column]:
        return F.max(F.when(is_rise, F.col(name))), F.max(F.when(~is_rise, F.col(name)))

    (up_slope, down_slope), (up_sum_sq, down_sum_sq) = pivot_by_direction(
        "slope"
    ), pivot_by_direction("variation")
    series_stats = fitted.groupBy(*SERIES_KEY).agg(
        F.count_if(is_rise).alias("n_rises"),
        F.count_if(~is_rise).alias("n_falls"),
        up_slope.alias("pass_through_up"),
        down_slope.alias("pass_through_down"),
        F.sum(F.pow(retail - F.col("slope") * wholesale, 2)).alias("residual"),
        (1 / up_sum_sq + 1 / down_sum_sq).alias("leverage"),
    )
    dof = F.col("n_rises") + F.col("n_falls") - 2
    slope_diff = F.col("pass_through_up") - F.col("pass_through_down")
    is_testable = (dof > 0) & (F.col("residual") >= _EXACT_FIT_TOLERANCE)
    t_statistic = F.when(
        is_testable, slope_diff / F.sqrt(F.col("residual") / dof * F.col("leverage"))
    )
    tests = series_stats.filter("n_rises > 0 AND n_falls > 0").withColumn(
        "p_value", t_two_sided(t_statistic, dof)
    )
    return with_false_discovery_control(tests.drop("residual", "leverage")).drop(
        "significant_bh"
    )
