"""Group split or merged states into constant-border regions, so that series are comparable across years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staplestat.functions.prices import margin
from staplestat.operators.joins import materialize_lookup, union_all
from staplestat.operators.panel import PRICE_COLUMNS, margins
from staplestat.sources.scratch import materialize_with_metrics


def build_region_mapping(state_register: DataFrame) -> DataFrame:
    """Map each `state` involved in a split or merge to its `region`.

    A region is a connected component of states, named after its alphabetically first member.
    """
    changes = state_register.select(
        F.array_compact(F.array("state", "split_from", "merged_into")).alias("names")
    )
    changes = changes.filter(F.size(F.array_distinct("names")) > 1).withColumn(
        "region", F.array_min("names")
    )
    # Propagate the minimum region label between border changes that share a state, until convergence.
    while True:
        exploded = changes.select("names", "region", F.explode("names").alias("state"))
        grouped = exploded.withColumn(
            "first", F.min("region").over(Window.partitionBy("state"))
        ).groupBy("names")
        relabeled = grouped.agg(
            F.min("first").alias("region"),
            (F.min("first") < F.min("region")).alias("has_moved"),
        )
        changes, metrics = materialize_with_metrics(
            relabeled, n_moved=F.count_if("has_moved")
        )
        if not metrics["n_moved"]:
            return changes.select(
                F.explode("names").alias("state"), "region"
            ).distinct()


def constant_border_panel(panel: DataFrame, state_register: DataFrame) -> DataFrame:
    """Compute mean prices, and the margin of those means, per region, commodity and date.

    Only states with a margin contribute, and `n_states` counts them. A state with no border changes is its own
    region, and its rows pass through without a shuffle.
    """
    df = margins(panel)
    region_map = materialize_lookup(build_region_mapping(state_register))
    price_cols = list(PRICE_COLUMNS.values())
    aggs = F.count("*").alias("n_states"), *(
        F.avg(name).alias(name) for name in price_cols
    )
    aggregated = (
        df.join(region_map, "state").groupBy("region", "commodity", "date").agg(*aggs)
    )
    unchanged = df.join(region_map, "state", "left_anti").withColumns(
        {"region": F.col("state"), "n_states": F.lit(1)}
    )
    return union_all([aggregated, unchanged.select(*aggregated.columns)]).withColumn(
        "margin_pct", margin()
    )
