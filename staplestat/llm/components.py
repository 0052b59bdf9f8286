"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplestat.operators.joins import materialize_lookup
from staplestat.session import MAX_GROUP_ROWS, get_size_limit
from staplestat.sources.scratch import materialize_with_count


def _relabel_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    joined = df.join(parents.toDF(column, "parent"), column, "left")
    return joined.withColumn(column, F.coalesce("parent", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `root` for every node in the undirected `edges` (`a`, `b`). Connected nodes share a root.

    Each iteration relabels every node with the minimum of itself and its neighbours under a newly seeded hash. This
    shrinks any graph, even a long chain, by a constant fraction until no edges remain. An iteration is one aggregation
    and two joins. Parallelism scales with the remaining edge count, regardless of component size or node degree.
    """
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    neighbour_pairs = [
        F.struct(F.col(node).alias("node"), F.col(other).alias("other"))
        for node in "ab"
        for other in "ab"
    ]
    edges, n_edges = materialize_with_count(edges.select(*endpoints))
    parent_tables = []
    while n_edges or not parent_tables:
        edges = edges.coalesce(
            1 + n_edges // get_size_limit(edges.sparkSession, MAX_GROUP_ROWS)
        )
        min_neighbour = F.min_by(
            "other", F.xxhash64(F.lit(len(parent_tables)), "other")
        )
        parents = materialize_lookup(
            edges.select(F.inline(F.array(*neighbour_pairs)))
            .groupBy("node")
            .agg(min_neighbour.alias("root"))
        )
        parent_tables.append(parents)
        contracted = _relabel_with_parents(
            _relabel_with_parents(edges, "a", parents), "b", parents
        ).filter("a != b")
        edges, n_edges = materialize_with_count(
            contracted.select(*endpoints).distinct()
        )

    # Resolve roots in reverse order to join the smallest tables first.
    roots = parent_tables.pop()
    while parent_tables:
        roots = materialize_lookup(
            _relabel_with_parents(parent_tables.pop(), "root", roots)
        )
    return roots
