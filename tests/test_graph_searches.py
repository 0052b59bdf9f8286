"""Tests for single-source lineage search and constant-border regions on graphs with cycles and long chains."""

from pyspark.sql import functions as F

from staplestat.operators.borders import build_region_mapping
from staplestat.operators.lineage_graph import find_descendants
from staplestat.sources.tables import from_rows
from tests.helpers import metered


def test_find_descendants_does_not_expand_unreachable_paths(spark):
    reachable_edges = map(
        str.split, ["j2 a b", "j1 a b", "j3 b c", "j4 c d", "j5 b d", "j6 d a"]
    )
    chain_df = spark.range(2000).select(
        F.lit("other"), F.col("id").cast("string"), (F.col("id") + 1).cast("string")
    )
    edges_df = from_rows(
        spark, reachable_edges, "job_name string, source string, target string"
    ).union(chain_df)
    with metered(spark) as metrics:
        descendants = find_descendants(edges_df, "a").collect()
    assert sorted(descendants) == [
        ("a", "j6", 3),
        ("b", "j1", 1),
        ("c", "j3", 2),
        ("d", "j5", 2),
    ]
    # Expanding the unreachable chain alone would produce two million paths.
    assert metrics["rows_shuffled"] < 4 * 2000


def test_region_uses_alphabetically_first_name_in_connected_component(spark):
    chain = [("E", "D", None), ("D", None, "F"), ("G", "F", "B")]
    border_changes = [*chain, ("A", None, None), ("C", "C", None), ("Y", "X", None)]
    register_df = from_rows(
        spark, border_changes, "state string, split_from string, merged_into string"
    )
    assert sorted(build_region_mapping(register_df).collect()) == [
        *((name, "B") for name in "BDEFG"),
        ("X", "X"),
        ("Y", "X"),
    ]
