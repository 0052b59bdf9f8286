"""Build the dashboard tables: filter options, selections and the overview matrix."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplestat.functions.prices import month_number, month_start, year_month
from staplestat.operators.joins import attach, materialize_lookup, union_all
from staplestat.operators.panel import has_positive_prices
from staplestat.operators.quantiles import exact_quantiles
from staplestat.operators.ranking import with_row_number
from staplestat.operators.star import MEASURES
from staplestat.sources.scratch import materialize
from staplestat.sources.tables import SERIES_KEY

EXPORT_COLUMNS = ("date", *SERIES_KEY, *MEASURES)

# Cap the color scale at this quantile of the cell values, so that one outlier does not wash out the rest.
COLOR_CAP_QUANTILE = 0.95


def filter_options(
    dim_state: DataFrame, dim_commodity: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Return filter options as `kind`, `position` and `value`: sorted states and commodities, and the date bounds."""
    name_options = [
        with_row_number(
            dimension.select(F.lit(kind).alias("kind"), F.col(kind).alias("value")),
            ["value"],
            "position",
        )
        for kind, dimension in (("state", dim_state), ("commodity", dim_commodity))
    ]
    date_range = dim_date.agg(
        F.min("date").alias("date_min"), F.max("date").alias("date_max")
    )
    date_bounds = date_range.unpivot([], date_range.columns, "kind", "date").dropna()
    date_options = date_bounds.select(
        "kind", F.lit(1).alias("position"), F.col("date").cast("string").alias("value")
    )
    return union_all([*name_options, date_options]).select("kind", "position", "value")


def filter_facts(
    view: DataFrame,
    states: Sequence[str],
    commodities: Sequence[str],
    start: datetime.date,
    end: datetime.date,
) -> DataFrame:
    """Filter facts by state, commodity and inclusive date range. An empty list matches no rows."""
    is_selected = F.col("state").isin(*states) & F.col("commodity").isin(*commodities)
    return view.filter(is_selected & F.col("date").between(start, end)).select(
        *EXPORT_COLUMNS
    )


def apply_selections(df: DataFrame, selections: DataFrame) -> DataFrame:
    """Filter like `filter_facts` for a table of selections, returning each row once per matching `selection_id`.

    Each selection is exploded into its series keys, which turns the filter into an equi-join.
    """
    requested_series = (
        selections.filter("date_start <= date_end")
        .withColumn("state", F.explode(F.array_distinct("states")))
        .select(
            "selection_id",
            "state",
            F.explode(F.array_distinct("commodities")).alias("commodity"),
            "date_start",
            "date_end",
        )
    )
    in_range = F.col("date").between(F.col("date_start"), F.col("date_end"))
    return (
        df.join(materialize_lookup(requested_series), list(SERIES_KEY))
        .filter(in_range)
        .select("selection_id", *df.columns)
    )


def required_fact_cells(
    selections: DataFrame, dim_commodity: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Return the (`commodity_id`, `year_month`) pairs that the selections can match, without scanning the facts."""
    date_range = dim_date.agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day")
    )
    start = F.greatest("date_start", "first_day")
    end = F.least("date_end", "last_day")
    candidates = attach(selections, date_range, []).filter(
        (F.size("states") > 0) & F.isnotnull("first_day") & (start <= end)
    )
    month_ranges = candidates.select(
        F.explode("commodities").alias("commodity"),
        month_number(start).alias("first"),
        month_number(end).alias("last"),
    )
    months = month_ranges.join(dim_commodity, "commodity").withColumn(
        "month", F.explode(F.sequence("first", "last"))
    )
    return months.select(
        "commodity_id", year_month(month_start("month")).alias("year_month")
    ).distinct()


def scatter_points(selected_rows: DataFrame) -> DataFrame:
    """Return the selected rows with positive prices, as log-scale axes require. No sampling is applied."""
    return selected_rows.filter(has_positive_prices()).drop("margin_pct")


def selection_summaries(selections: DataFrame, selected_rows: DataFrame) -> DataFrame:
    """Summarize each selection: `status`, counts of rows, margins and `scatter_points`, and the points' price ranges.

    The status is 'nothing_selected' if either list is empty, 'no_data' if no rows match, and 'ok' otherwise.
    """
    range_aggs = [
        agg_fn(F.when(has_positive_prices(), F.col(f"{market}_price"))).alias(
            f"{market}_{name}"
        )
        for market in ("wholesale", "retail")
        for name, agg_fn in (("min", F.min), ("max", F.max))
    ]
    counts = {
        "n_rows": F.count("*"),
        "n_margins": F.count("margin_pct"),
        "n_points": F.count_if(has_positive_prices()),
    }
    metrics = selected_rows.groupBy("selection_id").agg(
        *[expr.alias(name) for name, expr in counts.items()], *range_aggs
    )
    is_empty = (F.size("states") == 0) | (F.size("commodities") == 0)
    status = (
        F.when(is_empty, "nothing_selected")
        .when(F.isnull("n_rows"), "no_data")
        .otherwise("ok")
        .alias("status")
    )
    summaries = selections.join(metrics, "selection_id", "left").select(
        "selection_id", status, *metrics.columns[1:]
    )
    return summaries.fillna(0, list(counts))


def color_cap(cells: DataFrame, quantile: float = COLOR_CAP_QUANTILE) -> DataFrame:
    """Return one row with the upper limit of the color scale for `cell_medians`, or 1 if there are no cells."""
    cap = exact_quantiles(
        cells.select("median_margin"), [], "median_margin", {"color_cap": quantile}
    )
    return cap.select(F.coalesce("color_cap", F.lit(1.0)).alias("color_cap"))


def overview_matrix(cells: DataFrame) -> DataFrame:
    """Expand `cell_medians` into a dense matrix in long format, with each state's rank and the color cap.

    States are ranked by the unweighted mean of their available cells. Each commodity gets one row per rank.
    """
    cells = materialize(cells)
    state_means = cells.groupBy("state").agg(F.avg("median_margin").alias("state_mean"))
    ranked_states = materialize_lookup(
        with_row_number(state_means, [F.desc("state_mean"), "state"], "state_rank")
    )
    ranks = F.explode(F.sequence(F.lit(1), F.lit(ranked_states.count()).cast("long")))
    grid = (
        cells.select("commodity")
        .distinct()
        .withColumn("state_rank", ranks)
        .join(ranked_states, "state_rank")
    )
    matrix = grid.join(cells, list(SERIES_KEY), "left").fillna({"n": 0})
    return attach(
        matrix.select(*SERIES_KEY, "n", "median_margin", "state_mean", "state_rank"),
        color_cap(cells),
        [],
    )


def matrix_rows(matrix: DataFrame) -> DataFrame:
    """Aggregate the `overview_matrix` into one row per state, with a `cells` array sorted by commodity.

    Row size grows with the number of commodities, so prefer the long format for large matrices.
    """
    cells = F.sort_array(F.collect_list(F.struct("commodity", "median_margin"))).alias(
        "cells"
    )
    return matrix.groupBy("state_rank", "state", "state_mean").agg(cells)
