"""Monthly wholesale price dispersion across states: convergence, shocks, and event studies.

`monthly_dispersion` aggregates the panel to one row per commodity and month. The other operators take that
table as input, so the row count per commodity is bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplestat.functions.prices import (
    is_present,
    month_number,
    month_start,
    year_month,
)
from staplestat.functions.tails import ALPHA, f_tail
from staplestat.operators.periods import filter_valid_periods
from staplestat.operators.quantiles import array_quantile, exact_quantiles

EVENT_WINDOW_MONTHS = 3

# Reported months on each side of the rolling-median baseline window. Much longer than a shock lasts.
BASELINE_MONTHS = 12

# Residuals below this fraction of the total variation are treated as rounding error.
_EXACT_FIT_TOLERANCE = 1e-14


def monthly_dispersion(panel: DataFrame, price: str = "wholesale_price") -> DataFrame:
    """Aggregate state median prices by commodity and `month` number, weighting states equally.

    `price_level` is the median of the state medians. `cv_across_states` is their coefficient of variation
    (standard deviation / mean), or null if there is only one state or the mean is 0.
    """
    prices = panel.filter(is_present(price)).select(
        "commodity", month_number().alias("month"), "state", price
    )
    medians = exact_quantiles(
        prices,
        ["commodity", "month", "state"],
        price,
        {"median": 0.5},
        small_groups=True,
    )
    all_equal = (F.count("*") > 1) & (F.min("median") == F.max("median"))
    stddev = F.when(all_equal, 0.0).otherwise(F.stddev_samp("median"))
    return medians.groupBy("commodity", "month").agg(
        F.count("*").alias("n_states"),
        F.median("median").alias("price_level"),
        F.try_divide(stddev, F.avg("median")).alias("cv_across_states"),
    )


def dispersion_series(monthly: DataFrame) -> DataFrame:
    """Format the output of `monthly_dispersion` for display, with months as 'yyyy-MM'."""
    label = year_month(month_start("month")).alias("year_month")
    return monthly.select("commodity", label, "n_states", "cv_across_states")


def dispersion_trend(monthly: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Fit a least-squares dispersion trend per commodity. A significant negative slope indicates price convergence."""
    y, x = F.col("cv_across_states"), F.col("month")
    trends = (
        monthly.filter(y.isNotNull())
        .groupBy("commodity")
        .agg(
            F.count("*").alias("n_months"),
            F.when(F.min(y) < F.max(y), F.regr_slope(y, x))
            .otherwise(0.0)
            .alias("slope_per_month"),
            F.when(F.min(y) < F.max(y), F.regr_r2(y, x)).alias("explained"),
        )
        .filter("n_months >= 3")
    )
    dof = F.col("n_months") - 2
    unexplained = 1 - F.col("explained")
    f_statistic = F.when(
        unexplained > _EXACT_FIT_TOLERANCE,
        F.try_divide(dof * F.col("explained"), unexplained),
    )
    trend_tests = trends.withColumn("p_value", f_tail(f_statistic, F.lit(1), dof)).drop(
        "explained"
    )
    is_converging = (F.col("slope_per_month") < 0) & (F.col("p_value") < alpha)
    return trend_tests.withColumn(
        "is_converging", F.coalesce(is_converging, F.lit(False))
    )


def event_study(
    monthly: DataFrame, periods: DataFrame, window_months: int = EVENT_WINDOW_MONTHS
) -> DataFrame:
    """Return the commodity's mean dispersion before, during and after each valid period.

    The rows of `periods` must be distinct. Periods are evaluated independently, even if they overlap.
    """
    start_month = month_number("start_date")
    end_month = month_number("end_date")
    month = F.col("month")
    dispersion = monthly.filter(F.isnotnull("cv_across_states")).withColumnRenamed(
        "commodity", "priced_commodity"
    )
    in_window = (month >= start_month - window_months) & (
        end_month.isNull() | (month <= end_month + window_months)
    )
    in_period = (month >= start_month) & (end_month.isNull() | (month <= end_month))

    def mean_cv_where(condition: Column) -> Column:
        return F.avg(F.when(condition, F.col("cv_across_states")))

    return (
        filter_valid_periods(periods)
        .join(
            dispersion,
            (F.col("commodity") == F.col("priced_commodity")) & in_window,
            "left",
        )
        .groupBy(*periods.columns)
        .agg(
            F.count_if(in_period).alias("n_months_during"),
            mean_cv_where(month < start_month).alias("cv_before"),
            mean_cv_where(in_period).alias("cv_during"),
            mean_cv_where(month > end_month).alias("cv_after"),
        )
    )


def detect_shocks(
    monthly: DataFrame,
    onset_rise: float = 0.08,
    peak_rise: float = 0.2,
    dispersion_ratio: float = 1.3,
) -> DataFrame:
    """Detect supply shocks and return them as periods suitable for `event_study`.

    A shortage raises both prices and dispersion. Each month is compared with the commodity's rolling median,
    which tracks inflation but is robust to spikes. A month is flagged if its price level is at least `peak_rise`
    above that baseline, or at least `onset_rise` above it with dispersion at least `dispersion_ratio` times its
    own baseline. A shock is a run of flagged months that reaches both `peak_rise` and `dispersion_ratio`;
    seasonal variation reaches neither. A single missing month does not end a run.
    """
    month = F.col("month")
    commodity_window = Window.partitionBy("commodity").orderBy("month")
    baseline_window = commodity_window.rowsBetween(-BASELINE_MONTHS, BASELINE_MONTHS)
    measures = ("price_level", "cv_across_states")
    windowed = monthly.withColumns(
        {
            f"{name}_nearby": F.sort_array(F.collect_list(name).over(baseline_window))
            for name in measures
        }
    )
    baseline_price, baseline_cv = (
        array_quantile(f"{name}_nearby", 0.5) for name in measures
    )
    cv = F.col("cv_across_states")
    deviations = windowed.select(
        "commodity",
        "month",
        (F.try_divide("price_level", baseline_price) - 1).alias("rise"),
        F.try_divide(cv, baseline_cv).alias("ratio"),
        ((cv > 0) & (cv >= dispersion_ratio * baseline_cv)).alias("is_uneven"),
        F.lag("month").over(commodity_window).alias("month_before"),
    )
    flagged = deviations.filter(
        (F.col("rise") >= peak_rise)
        | ((F.col("rise") >= onset_rise) & F.col("is_uneven"))
    )
    continues_run = (F.lag("month").over(commodity_window) == F.col("month_before")) & (
        month - F.col("month_before") <= 2
    )
    return (
        flagged.withColumn("opens_run", ~F.coalesce(continues_run, F.lit(False)))
        .withColumn("run", F.count_if("opens_run").over(commodity_window))
        .groupBy("commodity", "run")
        .agg(
            month_start(F.min("month")).alias("start_date"),
            F.last_day(month_start(F.max("month"))).alias("end_date"),
            (F.max("month") - F.min("month") + 1).cast("long").alias("n_months"),
            year_month(month_start(F.max_by("month", F.struct("rise", -month)))).alias(
                "peak_month"
            ),
            F.max("rise").alias("peak_price_rise"),
            F.max("ratio").alias("peak_dispersion_ratio"),
            F.bool_or("is_uneven").alias("is_uneven"),
        )
        .filter((F.col("peak_price_rise") >= peak_rise) & F.col("is_uneven"))
        .drop("run", "is_uneven")
    )
