"""Lineage queries over the run log. `events_df` is the output of `sources.run_log.events`.

Events are ordered by log line rather than timestamp because of clock skew between writers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplestat.functions.text import full_match
from staplestat.operators.joins import attach
from staplestat.sources.run_log import COMPLETE, FAIL, START
from staplestat.sources.scratch import materialize

# Pattern for raw archive names, and the label that replaces a job's archives in a lineage diagram.
ARCHIVE_PATTERN = "data/raw/[0-9]+- export[.]zip"
ARCHIVE_LABEL = "data/raw/*.zip (%d commodity files)"

# Consecutive writes are first compared within buckets of this many log lines.
_LINES_PER_BUCKET = 100_000


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def latest_completed_runs(events_df: DataFrame) -> DataFrame:
    """Return each job's latest completed run, its inputs and outputs, and the line of the job's first completion."""
    run = F.struct(
        "line_no",
        "run_id",
        F.col("inputs.name").alias("inputs"),
        F.col("outputs.name").alias("outputs"),
    )
    return (
        events_df.filter(_is_event_type(COMPLETE))
        .select("job_name", "line_no", run.alias("run"))
        .groupBy("job_name")
        .agg(
            F.max_by("run", "line_no").alias("run"),
            F.min("line_no").alias("first_line_no"),
        )
        .select("job_name", "run.*", "first_line_no")
    )


def collapse_inputs(
    runs_df: DataFrame, pattern: str = ARCHIVE_PATTERN, label: str = ARCHIVE_LABEL
) -> DataFrame:
    """Replace inputs matching `pattern` with a single trailing `label` formatted with their count."""
    unmatched_inputs = F.filter("inputs", lambda name: ~full_match(name, pattern))
    n_matched = F.size("inputs") - F.size(unmatched_inputs)
    collapsed_inputs = F.array_append(
        unmatched_inputs, F.format_string(label, n_matched)
    )
    return runs_df.withColumn(
        "inputs", F.when(n_matched > 0, collapsed_inputs).otherwise(unmatched_inputs)
    )


def job_status(events_df: DataFrame) -> DataFrame:
    """Return each job's latest event, latest completed run and completion count. Supports streaming input."""
    complete_line = F.when(_is_event_type(COMPLETE), F.col("line_no"))
    return events_df.groupBy("job_name").agg(
        F.max("line_no").alias("last_line"),
        F.max_by("event_type", "line_no").alias("last_event_type"),
        F.max(complete_line).alias("last_complete_line"),
        F.max_by("run_id", complete_line).alias("last_complete_run_id"),
        F.count(complete_line).alias("n_complete_events"),
    )


def unfinished_runs(events_df: DataFrame) -> DataFrame:
    """Return runs that started but never completed, flagged for restart unless the job has completed since."""
    runs_df = materialize(
        events_df.groupBy("job_name", "run_id").agg(
            F.min(F.when(_is_event_type(START), F.col("line_no"))).alias("start_line"),
            F.max(F.when(_is_event_type(COMPLETE), F.col("line_no"))).alias(
                "complete_line"
            ),
            F.bool_or(_is_event_type(FAIL)).alias("has_failed"),
        )
    )
    unfinished_df = runs_df.filter(
        "run_id is not null and start_line is not null and complete_line is null"
    )
    latest_completions_df = runs_df.groupBy("job_name").agg(
        F.max("complete_line").alias("job_complete_line")
    )
    is_superseded = F.coalesce(
        F.col("job_complete_line") > F.col("start_line"), F.lit(False)
    )
    return attach(unfinished_df, latest_completions_df, ["job_name"]).select(
        "job_name",
        "run_id",
        "start_line",
        "has_failed",
        (~is_superseded).alias("needs_restart"),
    )


def dataset_writes(events_df: DataFrame) -> DataFrame:
    """Return one row per completed run and output dataset with a logged schema, keeping the first of any duplicates."""
    schema_outputs = F.filter(
        "outputs", lambda output: F.size(output["facets"]["schema"]["fields"]) > 0
    )
    runs_df = events_df.filter(_is_event_type(COMPLETE)).select(
        "job_name", "line_no", schema_outputs.alias("outputs")
    )
    runs_df = runs_df.withColumn("names", F.col("outputs.name"))
    unique_outputs = F.filter(
        "outputs",
        lambda output, index: F.array_position("names", output["name"]) == index + 1,
    )
    return runs_df.select(
        "job_name", "line_no", F.explode(unique_outputs).alias("output")
    ).select(
        F.col("output.name").alias("dataset"),
        "line_no",
        "job_name",
        F.col("output.facets.schema.fields"),
    )


def dataset_columns(events_df: DataFrame) -> DataFrame:
    """Return a catalog of each dataset's columns as of its latest write."""
    latest_write = F.max_by(F.struct("fields", "job_name", "line_no"), "line_no").alias(
        "write"
    )
    writes_df = dataset_writes(events_df).groupBy("dataset").agg(latest_write)
    return writes_df.select(
        "dataset", "write", F.posexplode("write.fields").alias("position", "field")
    ).select(
        "dataset",
        F.col("position").cast("long"),
        F.col("field.name").alias("column_name"),
        F.col("field.type").alias("column_type"),
        "write.job_name",
        "write.line_no",
    )


def schema_changes(
    events_df: DataFrame, lines_per_bucket: int = _LINES_PER_BUCKET
) -> DataFrame:
    """Return the columns each write added, removed or retyped relative to the dataset's previous write.

    Writes can be heavily skewed toward one dataset, so they are first ordered within buckets of log lines. Only
    the first and last write of each bucket enter the per-dataset window that compares across bucket boundaries.
    """
    window = Window.partitionBy(
        "dataset", F.floor(F.col("line_no") / lines_per_bucket)
    ).orderBy("line_no")
    window_cols = {
        "earlier": F.lag("fields").over(window),
        "is_last": F.lead("line_no").over(window).isNull(),
    }
    is_first = F.isnull("earlier")
    has_changed = F.col("earlier") != F.col("fields")
    writes_df = materialize(
        dataset_writes(events_df)
        .withColumns(window_cols)
        .filter(is_first | F.col("is_last") | has_changed)
    )
    prev_bucket_fields = F.when(
        is_first, F.lag("fields").over(Window.partitionBy("dataset").orderBy("line_no"))
    )
    boundary_writes_df = writes_df.filter(is_first | F.col("is_last")).withColumn(
        "earlier", prev_bucket_fields
    )

    old_type, new_type = (
        F.try_element_at(F.map_from_entries(schema_col), F.col("column_name"))
        for schema_col in ("earlier", "fields")
    )
    change_type = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .otherwise("retyped")
    )
    return (
        writes_df.unionByName(boundary_writes_df)
        .filter(has_changed)
        .withColumn(
            "column_name", F.explode(F.array_union("earlier.name", "fields.name"))
        )
        .filter(~old_type.eqNullSafe(new_type))
        .select(
            "dataset",
            "line_no",
            "column_name",
            "job_name",
            change_type.alias("change"),
            old_type.alias("old_type"),
            new_type.alias("new_type"),
        )
    )
