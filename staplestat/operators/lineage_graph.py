"""Build and traverse the dataset lineage graph. `runs_df` is the output of `lineage.latest_completed_runs`.

The graph may be cyclic and arbitrarily deep. Traversals checkpoint every iteration, which keeps the query plan
from growing and limits recomputation after an executor failure to one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplestat.operators.joins import materialize_lookup
from staplestat.operators.ranking import with_row_number
from staplestat.session import MAX_GROUP_ROWS, get_size_limit, get_target_parallelism
from staplestat.sources.scratch import materialize, materialize_with_metrics


def edges(runs_df: DataFrame) -> DataFrame:
    """Return one edge per input-output pair of each run, with the input and output array positions."""
    return (
        runs_df.select(
            "job_name",
            "outputs",
            F.posexplode("inputs").alias("input_position", "source"),
        )
        .select("*", F.posexplode("outputs").alias("output_position", "target"))
        .select(
            "job_name",
            F.col("input_position").cast("long"),
            F.col("output_position").cast("long"),
            "source",
            "target",
        )
    )


def nodes(runs_df: DataFrame) -> DataFrame:
    """Assign each dataset a zero-based node ID in order of first appearance in the lineage diagram.

    Jobs are ordered by first completion. Within a job, the order is its first input, its outputs, then its
    remaining inputs. Jobs without inputs have no edges and are skipped.
    """
    visit_order = F.concat(F.slice("inputs", 1, 1), "outputs", "inputs")
    visits_df = runs_df.filter(F.size("inputs") > 0).select(
        "first_line_no", F.posexplode(visit_order).alias("step", "dataset")
    )
    first_visits_df = visits_df.groupBy("dataset").agg(
        F.min(F.struct("first_line_no", "step")).alias("first_met")
    )
    return with_row_number(first_visits_df, ["first_met"], "number").select(
        (F.col("number") - 1).alias("node_id"), "dataset"
    )


def with_node_ids(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Add `source_id` and `target_id` to the edges."""
    joined_df = edges_df
    for endpoint in ("source", "target"):
        joined_df = joined_df.join(
            nodes_df.select("dataset", "node_id").toDF(endpoint, f"{endpoint}_id"),
            endpoint,
        )
    return joined_df.select(*edges_df.columns, "source_id", "target_id")


def _join_on_via(prefixes_df: DataFrame, suffixes_df: DataFrame) -> DataFrame:
    """Join path prefixes to suffixes on `via`, salting high-degree nodes to spread their pairs across tasks."""
    spark = prefixes_df.sparkSession
    degrees_df = (
        prefixes_df.groupBy("via")
        .agg(F.count("*").alias("n_in"))
        .join(suffixes_df.groupBy("via").count(), "via")
    )
    salts_needed = F.ceil(
        F.col("n_in") / get_size_limit(spark, MAX_GROUP_ROWS) * F.col("count")
    )
    hubs_df = degrees_df.select(
        "via",
        F.least(salts_needed, F.lit(get_target_parallelism(spark))).alias("n_salts"),
    ).filter("n_salts > 1")
    hubs_df = materialize_lookup(hubs_df)
    n_salts = F.coalesce("n_salts", F.lit(1))
    salted_df = prefixes_df.join(hubs_df, "via", "left").withColumn(
        "salt", F.pmod(F.xxhash64("source"), n_salts)
    )
    replicated_df = suffixes_df.join(hubs_df, "via", "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    # Force a sort-merge join: Spark estimates size from the run log, but the paths can be far too large to broadcast.
    return salted_df.join(replicated_df.hint("merge"), ["via", "salt"]).select(
        "source", "target", "hops"
    )


def find_descendants(edges_df: DataFrame, origin: str) -> DataFrame:
    """Return each `target` downstream of `origin`, with the minimum `hops` and the `job_name` of the last hop.

    Uses breadth-first search from `origin`, so intermediate results contain only reachable datasets.
    """
    next_edges_df = edges_df.filter(F.col("source") == origin)
    visited_df = next_edges_df.select(
        "target", F.lit(0).cast("long").alias("hops"), "job_name"
    ).limit(0)
    for hops in count(1):
        grouped = visited_df.union(
            next_edges_df.select("target", F.lit(hops), "job_name")
        ).groupBy("target")
        shortest_df = grouped.agg(
            F.min(F.struct("hops", "job_name")).alias("step")
        ).select("target", "step.*")
        visited_df, metrics = materialize_with_metrics(
            shortest_df, farthest=F.max("hops")
        )
        if metrics["farthest"] != hops:
            return visited_df.select("target", "job_name", "hops")
        frontier_df = visited_df.filter(F.col("hops") == hops).select(
            F.col("target").alias("source")
        )
        next_edges_df = edges_df.join(frontier_df, "source", "left_semi")


def transitive_closure(edges_df: DataFrame) -> DataFrame:
    """Return every reachable pair of distinct datasets, with the minimum `hops` between them.

    Each iteration doubles the covered distance d. A new shortest path of up to 2d hops splits uniquely into
    a prefix of d hops and a known suffix, so only pairs at distance d need to be extended.
    """
    is_not_self_loop = F.col("source") != F.col("target")
    direct_edges_df = (
        edges_df.filter(is_not_self_loop).select("source", "target").distinct()
    )
    paths_df = materialize(direct_edges_df.withColumn("hops", F.lit(1).cast("long")))
    for distance in (2**iteration for iteration in count()):
        prefixes_df = paths_df.filter(F.col("hops") == distance).select(
            "source", F.col("target").alias("via")
        )
        if prefixes_df.isEmpty():
            return paths_df
        suffixes_df = paths_df.select(
            F.col("source").alias("via"),
            "target",
            (F.col("hops") + distance).alias("hops"),
        )
        extended_df = _join_on_via(prefixes_df, suffixes_df).filter(is_not_self_loop)
        paths_df = materialize(
            paths_df.unionByName(extended_df)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )


def stale_jobs(runs_df: DataFrame) -> DataFrame:
    """Flag jobs that need a rerun, with each one's distance from the nearest directly stale job.

    A job is directly stale (depth 0) if another job wrote one of its inputs after it ran. The traversal alternates
    between jobs and datasets to avoid a Cartesian product of each dataset's writers and readers.
    """
    runs_df = materialize(runs_df.select("job_name", "line_no", "inputs", "outputs"))
    reads_df, writes_df = (
        runs_df.select("job_name", "line_no", F.explode(column).alias("dataset"))
        for column in ("inputs", "outputs")
    )
    latest_writes_df = writes_df.groupBy("dataset").agg(
        F.max("line_no").alias("written_at")
    )
    stale_reads_df = reads_df.join(latest_writes_df, "dataset").filter(
        "written_at > line_no"
    )
    stale_jobs_df = stale_reads_df.select(
        "job_name", F.lit(0).cast("long").alias("stale_depth")
    ).limit(0)
    for depth in count():
        grouped = stale_jobs_df.union(
            stale_reads_df.select("job_name", F.lit(depth))
        ).groupBy("job_name")
        stale_jobs_df, metrics = materialize_with_metrics(
            grouped.agg(F.min("stale_depth").alias("stale_depth")),
            deepest=F.max("stale_depth"),
        )
        if metrics["deepest"] != depth:
            break
        stale_writes_df = writes_df.join(
            stale_jobs_df.filter(F.col("stale_depth") == depth), "job_name", "left_semi"
        )
        stale_reads_df = reads_df.join(stale_writes_df, "dataset", "left_semi")
    joined_df = runs_df.join(stale_jobs_df, "job_name", "left")
    return joined_df.select(
        "job_name",
        "line_no",
        F.isnotnull("stale_depth").alias("is_stale"),
        "stale_depth",
    )
