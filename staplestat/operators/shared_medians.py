"""Compute all reported medians in two shared scans: one counts rows per value range and one selects the ranks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplestat.operators import bootstrap
from staplestat.operators.outliers import (
    margins_with_outlier_flag,
    median_shift,
    repivot_without_outliers,
)
from staplestat.operators.panel import margins
from staplestat.operators.quantiles import order_statistics
from staplestat.operators.summaries import MARGIN, margin_moments, rank_by_median
from staplestat.sources.scratch import materialize_compact, stage
from staplestat.sources.tables import SERIES_KEY

_ALL, _TRIMMED = "main", "without_outliers"


def _explode_scopes(df: DataFrame, scopes: Mapping[str, Column]) -> DataFrame:
    """Emit each margin once per `scope`, with its group `name`. A null name excludes the margin from that scope."""
    labels = [
        F.struct(F.lit(scope).alias("scope"), name.alias("name"))
        for scope, name in scopes.items()
    ]
    return df.select(F.inline(F.array(*labels)), MARGIN).filter(F.isnotnull("name"))


class SharedMedians:
    """The medians of a panel's margins: overall and bootstrapped, per state, per commodity, and without outliers.

    Uses the outlier flags in the `long` table if provided, and the panel's own outlier fences otherwise.
    """

    def __init__(self, panel: DataFrame, long: DataFrame | None = None):
        scopes = {_ALL: F.lit(""), **{group: F.col(group) for group in SERIES_KEY}}
        if long is None:
            scoped = _explode_scopes(
                margins_with_outlier_flag(panel),
                {**scopes, _TRIMMED: F.when(~F.col("has_outlier"), "")},
            )
        else:
            trimmed = stage(repivot_without_outliers(long).select(MARGIN))
            scoped = _explode_scopes(margins(panel), scopes).union(
                _explode_scopes(trimmed, {_TRIMMED: F.lit("")})
            )
        resamples = F.when(F.col("scope") == _ALL, bootstrap.RESAMPLES).otherwise(0)
        ranks = bootstrap.middle_ranks(resamples)
        self._groups = materialize_compact(
            order_statistics(scoped, ["scope", "name"], MARGIN, ranks, margin_moments())
        )

    def _single(self, scope: str) -> DataFrame:
        """Return exactly one row for an ungrouped scope, even if it has no margins."""
        scope_stats = self._groups.filter(F.col("scope") == scope)
        return scope_stats.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
            F.first("picked").alias("picked"),
        )

    def summary(self, group: str) -> DataFrame:
        """Return the equivalent of `summaries.margin_summary` by 'state' or 'commodity'."""
        group_stats = self._groups.filter(F.col("scope") == group).withColumnRenamed(
            "name", group
        )
        return rank_by_median(
            group_stats.withColumn("median_margin", bootstrap.median_of_draw(0)), group
        )

    def interval(self) -> DataFrame:
        """Return the equivalent of `bootstrap.bootstrap_median` over all margins."""
        return bootstrap.percentile_interval(self._single(_ALL))

    def outlier_sensitivity(self) -> DataFrame:
        """Compare the median with and without outliers, as in `outliers.outlier_sensitivity`."""
        medians = [
            self._single(scope)
            .select("n", bootstrap.median_of_draw(0))
            .toDF(f"n_{scope}", f"median_{scope}")
            for scope in (_ALL, _TRIMMED)
        ]
        return median_shift(*medians)
