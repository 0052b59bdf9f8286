"""Job and dataset lineage queries over the run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.jobs.lineage import run_lineage_graph
from staplestat.operators import lineage, lineage_graph
from staplestat.sources import run_log, tables
from staplestat.sources.scratch import new_folder


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_log.events(tables.load(spark, data_dir, "lineage_log"))


def _load_current_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.latest_completed_runs(_load_events(spark, data_dir))


def scan_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log into a typed table, flagging malformed lines and counting input and output datasets."""
    count_cols = {
        f"n_{column}": F.array_size(column).cast("long")
        for column in ("inputs", "outputs")
    }
    parsed_df = run_log.parse_lines(tables.load(spark, data_dir, "lineage_log"))
    return parsed_df.withColumns(count_cols).drop("inputs", "outputs")


def latest_complete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs and outputs of each job's latest completed run, with raw archives collapsed into one label."""
    return lineage.collapse_inputs(_load_current_runs(spark, data_dir)).drop(
        "first_line_no"
    )


def dataset_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's columns from its most recently logged output schema."""
    return lineage.dataset_columns(_load_events(spark, data_dir))


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that were added, removed or changed type between successive writes of each dataset."""
    return lineage.schema_changes(_load_events(spark, data_dir))


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that started but never completed, flagging those that still need a restart."""
    return lineage.unfinished_runs(_load_events(spark, data_dir))


def lineage_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datasets in the lineage graph with their node IDs."""
    return lineage_graph.nodes(
        lineage.collapse_inputs(_load_current_runs(spark, data_dir))
    )


def lineage_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return everything downstream of each dataset, for impact analysis and for tracing results to archives."""
    return lineage_graph.transitive_closure(
        lineage_graph.edges(_load_current_runs(spark, data_dir))
    )


def stale_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the jobs that must be rerun because an upstream dataset was rewritten."""
    return lineage_graph.stale_jobs(_load_current_runs(spark, data_dir))


def job_lineage_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current lineage graph to a new directory and return its edges."""
    return run_lineage_graph(
        spark, tables.location(data_dir, "lineage_log"), new_folder(spark, "lineage")
    )
