"""Descriptive statistics of margins. `margins` is always a DataFrame with one non-missing `margin_pct` per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplestat.functions.prices import margin
from staplestat.operators.joins import attach
from staplestat.operators.outliers import is_outside_fences, with_fences
from staplestat.operators.panel import price_pairs
from staplestat.operators.quantiles import exact_quantiles
from staplestat.operators.ranking import small_table_row_number, with_row_number
from staplestat.sources.tables import SERIES_KEY

MARGIN = "margin_pct"
HISTOGRAM_BINS = 60

# Box plot whiskers extend up to this many interquartile ranges beyond the quartiles.
WHISKER_FACTOR = 1.5


def _is_non_constant(value_col: str) -> Column:
    """Check for variation by comparing min and max, since a computed variance may be floating-point noise."""
    return F.min(value_col) < F.max(value_col)


def _correlation(x: str, y: str) -> Column:
    ratio = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.when(
        _is_non_constant(x) & _is_non_constant(y),
        F.greatest(F.least(ratio, F.lit(1.0)), F.lit(-1.0)),
    )


def margin_moments() -> list[Column]:
    return [
        F.avg(MARGIN).alias("mean_margin"),
        F.stddev_samp(MARGIN).alias("std_margin"),
    ]


def rank_by_median(stats: DataFrame, group: str) -> DataFrame:
    summary = stats.select(group, "n", "mean_margin", "median_margin", "std_margin")
    rank_col = f"{group}_rank"
    return with_row_number(summary, [F.desc("median_margin"), group], rank_col).orderBy(
        rank_col
    )


def margin_summary(margins: DataFrame, group: str) -> DataFrame:
    """Compute the count, mean, median and standard deviation per group, ranked by descending median."""
    stats = exact_quantiles(
        margins.select(group, MARGIN),
        [group],
        MARGIN,
        {"median_margin": 0.5},
        margin_moments(),
    )
    return rank_by_median(stats, group)


def _price_pair_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_pairs"),
        _correlation("retail_price", "wholesale_price").alias(
            "retail_wholesale_correlation"
        ),
        F.count(MARGIN).alias("n_margins"),
        F.avg(MARGIN).alias("mean_margin"),
    ]


def _shape_aggregates() -> list[Column]:
    is_defined = (F.count(MARGIN) >= 3) & _is_non_constant(MARGIN)
    moments = {"skewness": F.skewness, "excess_kurtosis": F.kurtosis}
    return [
        F.when(is_defined, moment(MARGIN)).alias(name)
        for name, moment in moments.items()
    ]


def overall_summary(panel: DataFrame) -> DataFrame:
    """Return one row with the retail-wholesale price correlation and the count, mean and median of all margins."""
    pairs = price_pairs(panel).select(
        "retail_price", "wholesale_price", margin().alias(MARGIN)
    )
    return exact_quantiles(
        pairs, [], MARGIN, {"median_margin": 0.5}, _price_pair_aggregates()
    ).drop("n")


def overall_moments(panel: DataFrame) -> DataFrame:
    """Compute one row in a single scan: `summary` (`overall_summary` without median) and `shape` (`shape_moments`)."""
    pairs = price_pairs(panel).withColumn(MARGIN, margin())
    return pairs.agg(
        F.struct(*_price_pair_aggregates()).alias("summary"),
        F.struct(*_shape_aggregates()).alias("shape"),
    )


def price_correlation(panel: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Compute the Pearson correlation of retail and wholesale prices per group; null if either is constant."""
    correlation = _correlation("retail_price", "wholesale_price").alias("correlation")
    return (
        price_pairs(panel).groupBy(*by).agg(F.count("*").alias("n_pairs"), correlation)
    )


def shape_moments(margins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute population skewness and excess kurtosis per group; null if n < 3 or the values are constant."""
    return margins.groupBy(*by).agg(F.count(MARGIN).alias("n"), *_shape_aggregates())


def box_stats(margins: DataFrame, group: str) -> DataFrame:
    """Compute the quartiles, whiskers and number of margins beyond the whiskers, per group."""
    values = margins.select(group, MARGIN)
    quartiles = exact_quantiles(
        values, [group], MARGIN, {"q1": 0.25, "median_margin": 0.5, "q3": 0.75}
    )
    inlier_margin = F.when(~is_outside_fences(MARGIN), F.col(MARGIN))
    return (
        attach(values, with_fences(quartiles, WHISKER_FACTOR), [group])
        .groupBy(*quartiles.columns)
        .agg(
            F.least(F.min(inlier_margin), "q1").alias("whisker_low"),
            F.greatest(F.max(inlier_margin), "q3").alias("whisker_high"),
            F.count_if(is_outside_fences(MARGIN)).alias("n_outside"),
        )
    )


def cell_medians(margins: DataFrame) -> DataFrame:
    """Compute `n` and `median_margin` per state and commodity."""
    return exact_quantiles(
        margins, SERIES_KEY, MARGIN, {"median_margin": 0.5}, small_groups=True
    )


def weighted_ranking(cells: DataFrame) -> DataFrame:
    """Rank states by the count-weighted mean of their `cell_medians`, which is not the same as their pooled median."""
    weighted_mean = F.sum(F.col("median_margin") * F.col("n")) / F.sum("n")
    states = cells.groupBy("state").agg(
        weighted_mean.alias("median_margin"), F.sum("n").alias("n")
    )
    rank = small_table_row_number(F.desc("median_margin"), "state")
    return states.withColumn("state_rank", rank).orderBy("state_rank")


def state_rank_by_year(margins: DataFrame) -> DataFrame:
    """Rank states by median margin per year, with the year-over-year rank change (positive if the state moved up)."""
    values = margins.select(F.year("date").cast("long").alias("year"), "state", MARGIN)
    medians = exact_quantiles(values, ["year", "state"], MARGIN, {"median_margin": 0.5})
    ranked = medians.withColumn(
        "state_rank",
        small_table_row_number(F.desc("median_margin"), "state", within=["year"]),
    )
    prior_year_window = Window.partitionBy("state").orderBy("year").rangeBetween(-1, -1)
    return ranked.withColumn(
        "rank_change", F.max("state_rank").over(prior_year_window) - F.col("state_rank")
    )


def histogram(
    margins: DataFrame,
    by: Sequence[str] = (),
    bins: int = HISTOGRAM_BINS,
    keep_empty: bool = False,
) -> DataFrame:
    """Count margins in `bins` equal-width bins between each group's minimum and maximum.

    The maximum falls in the last bin. A group whose margins are all equal has only bin 1.
    """
    values = margins.select(*by, MARGIN)
    bounds = values.groupBy(*by).agg(
        F.min(MARGIN).alias("low"), F.max(MARGIN).alias("high")
    )
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_index = F.floor(F.try_divide(bins * (F.col(MARGIN) - low), span))
    bin_number = F.least(F.coalesce(bin_index, F.lit(0)) + 1, F.lit(bins)).alias("bin")
    counts = (
        attach(values, bounds, by)
        .groupBy(*by, "low", "high", bin_number)
        .agg(F.count("*").alias("n"))
    )
    if keep_empty:
        counts_by_bin = F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias(
            "filled"
        )
        all_bins = F.sequence(
            F.lit(1).cast("long"), F.when(span > 0, bins).otherwise(1)
        )
        counts = (
            counts.groupBy(*by, "low", "high")
            .agg(counts_by_bin)
            .withColumn("bin", F.explode(all_bins))
        )
        counts = counts.withColumn(
            "n", F.coalesce(F.try_element_at("filled", F.col("bin")), F.lit(0))
        )
    bin_low, bin_high = (
        low + edge * span / bins for edge in (F.col("bin") - 1, F.col("bin"))
    )
    return counts.select(
        *by, "bin", bin_low.alias("bin_low"), bin_high.alias("bin_high"), "n"
    )
