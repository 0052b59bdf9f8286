"""Failure reporting for strict jobs: write all input failures to a table and raise one error that points to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staplestat.operators.contracts import ContractError
from staplestat.operators.joins import union_all
from staplestat.sources import tables
from staplestat.sources.scratch import new_folder

FAILURES_SCHEMA = (
    "stage string, dataset_id bigint, source_row bigint, column_name string, check_name string, failed_value string, "
    "path string, reason string"
)

# Maximum number of archives listed in an error message. The failure report contains all of them.
_MAX_ARCHIVES_IN_MESSAGE = 20


class RejectedInputError(ContractError):
    """A strict job rejected invalid input and wrote no outputs. `failures` is the table stored at `report_path`."""

    def __init__(self, message: str, report_path: str, failures: DataFrame):
        super().__init__(message)
        self.report_path = report_path
        self.failures = failures


def from_archive_problems(problems_df: DataFrame) -> DataFrame:
    """Convert rows with `dataset_id`, `path`, `status` and `reason` to failure records."""
    return problems_df.select(
        "dataset_id", F.col("status").alias("check_name"), "path", "reason"
    )


def from_rejected_rows(rejected_df: DataFrame) -> DataFrame:
    """Explode raw rows rejected by a data contract into one failure record per rejection reason."""
    source_row = F.col(
        "row_id" if "row_id" in rejected_df.columns else "source_row"
    ).alias("source_row")
    return rejected_df.select(
        F.col("source_dataset_id").alias("dataset_id"), source_row, F.inline("reasons")
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_or_empty(spark, path, FAILURES_SCHEMA)


def _summary(report: DataFrame) -> list[str]:
    """Return one line per failed check, then one per failed archive, up to `_MAX_ARCHIVES_IN_MESSAGE` archives."""
    aggregates = F.count("*").alias("n"), F.min(
        F.coalesce("failed_value", "path")
    ).alias("example")
    lines = sorted(
        f"{row.column_name or 'archive'} fails {row.check_name} {row.n} time(s), for example {row.example!r}"
        for row in report.groupBy("column_name", "check_name")
        .agg(*aggregates)
        .collect()
    )
    archives = (
        report.select("path", "reason")
        .dropna()
        .orderBy("path")
        .take(_MAX_ARCHIVES_IN_MESSAGE)
        if lines
        else []
    )
    return lines + [f"{path}: {reason}" for path, reason in archives]


def raise_on_failures(
    stage: str, failure_dfs: list[DataFrame], report_path: str | None = None
) -> None:
    """Write the failures, by default to the shared scratch folder, and raise `RejectedInputError` if there are any."""
    spark = failure_dfs[0].sparkSession
    report_path = report_path or new_folder(spark, "failures")
    combined_df = union_all(failure_dfs).withColumn("stage", F.lit(stage))
    tables.overwrite(combined_df.to(StructType.fromDDL(FAILURES_SCHEMA)), report_path)
    report = read_report(spark, report_path)
    if lines := _summary(report):
        heading = f"The {stage} stopped on bad input. The table at {report_path} lists every failure:"
        raise RejectedInputError("\n  ".join([heading, *lines]), report_path, report)
