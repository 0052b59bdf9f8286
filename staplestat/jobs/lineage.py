"""Build the current dataset lineage graph from the run log, and trace archives through it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.jobs.layout import OutputLayout
from staplestat.jobs.warehouse import TABLES, Warehouse
from staplestat.operators import lineage_graph
from staplestat.operators.joins import materialize_lookup
from staplestat.operators.lineage import (
    ARCHIVE_PATTERN,
    collapse_inputs,
    latest_completed_runs,
)
from staplestat.sources import archives, files, run_log, tables
from staplestat.sources.scratch import materialize

NODES_SCHEMA = "node_id bigint, dataset string"
EDGES_SCHEMA = (
    "job_name string, input_position bigint, output_position bigint, source string, target string, "
    "source_id bigint, target_id bigint"
)


def run_lineage_graph(
    spark: SparkSession, log: str, output: str, archive_pattern: str = ARCHIVE_PATTERN
) -> DataFrame:
    """Write the node and edge tables under `output` and return the edges.

    Job inputs that match `archive_pattern` are collapsed into a single node to keep the graph readable.
    """
    layout = OutputLayout(output)
    runs_df = materialize(
        collapse_inputs(
            latest_completed_runs(run_log.events(run_log.read_lines(spark, log))),
            archive_pattern,
        )
    )
    if runs_df.isEmpty():
        raise ValueError(
            f"The log at {log} has no completed run, so there is no lineage yet. Run a job first."
        )
    tables.overwrite(lineage_graph.nodes(runs_df), layout.lineage_nodes)
    nodes_df = tables.read(spark, layout.lineage_nodes, NODES_SCHEMA)
    tables.overwrite(
        lineage_graph.with_node_ids(lineage_graph.edges(runs_df), nodes_df),
        layout.lineage_edges,
    )
    return tables.read(spark, layout.lineage_edges, EDGES_SCHEMA)


def trace_archives(spark: SparkSession, output: str) -> DataFrame:
    """Trace each loaded archive to its downstream tables and results, using the run log under `output`.

    Return one row per archive and `target`, with the job that wrote the target, the shortest path length (`hops`) and
    the number of records the archive contributes. The count is null for dimension tables. No stage is run.
    """
    layout = OutputLayout(output)
    warehouse = Warehouse(spark, output)
    if not files.exists(spark, layout.loaded_archives):
        raise FileNotFoundError(
            f"No archives have been loaded into {output}. Run the ingest first."
        )
    target_paths = {
        "raw": layout.raw,
        "long": layout.long,
        "wide": layout.wide,
        "results": layout.results,
    }
    target_paths |= {name: warehouse.location(name) for name in TABLES}
    runs_df = materialize(
        latest_completed_runs(run_log.events(run_log.read_lines(spark, layout.run_log)))
    )
    descendants_df = lineage_graph.find_descendants(
        lineage_graph.edges(runs_df), layout.loaded_archives
    )
    labels_df = tables.from_rows(
        spark, target_paths.items(), "label string, target string"
    )
    targets_df = descendants_df.join(labels_df, "target").select(
        F.col("label").alias("target"), "job_name", "hops"
    )

    counts_df = _count_records_per_target(spark, layout)
    archives_df = tables.read(
        spark, layout.loaded_archives, archives.LOADED_ARCHIVES_SCHEMA
    )
    count_structs = [
        F.struct(
            F.lit(label).alias("target"),
            (F.col(label) if label in counts_df.columns else F.lit(None)).alias(
                "n_records"
            ),
        )
        for label in target_paths
    ]
    unpivoted_df = (
        archives_df.join(counts_df, "dataset_id", "left")
        .fillna(0)
        .select(*archives_df.columns, F.inline(F.array(*count_structs)))
    )
    return unpivoted_df.join(materialize_lookup(targets_df), "target").select(
        *archives_df.columns, "target", "job_name", "hops", "n_records"
    )


def _count_records_per_target(spark: SparkSession, layout: OutputLayout) -> DataFrame:
    """Return record counts per `dataset_id`, with one column for each non-dimension target."""
    raw_df = tables.read(spark, layout.raw, tables.INGESTED_PRICES)
    raw_counts_df = raw_df.groupBy("source_dataset_id").agg(F.count("*").alias("raw"))
    wide_df = tables.read_or_empty(spark, layout.wide, tables.WIDE_PRICES)
    prices_df = tables.read_or_empty(spark, layout.long, tables.LONG_PRICES).join(
        wide_df, list(tables.PANEL_KEY), "left"
    )
    count_columns = {
        "long": "*",
        "wide": "price",
        "fact_price": "price",
        "results": "margin_pct",
    }
    downstream_counts_df = prices_df.groupBy("source_dataset_id").agg(
        *[F.count(column).alias(label) for label, column in count_columns.items()]
    )
    return raw_counts_df.join(
        downstream_counts_df, "source_dataset_id", "full"
    ).withColumnRenamed("source_dataset_id", "dataset_id")
