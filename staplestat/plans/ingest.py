"""Queries that ingest landed archives into the raw table."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from staplestat.jobs.analysis import read_state_summary
from staplestat.jobs.catalog import run_source_catalog
from staplestat.jobs.end_to_end import run_stages
from staplestat.jobs.ingest import run_ingest
from staplestat.jobs.layout import OutputLayout
from staplestat.jobs.lineage import trace_archives
from staplestat.jobs.revisions import run_revisions
from staplestat.plans.inputs import load_registry
from staplestat.sources import archives, failures, tables
from staplestat.sources.delivery import Delivery, unpack
from staplestat.sources.scratch import new_folder


def _get_input_locations(data_dir: str) -> tuple[str, str]:
    return tables.location(data_dir, "landed_archives"), tables.location(
        data_dir, "source_registry"
    )


def _read_landed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.read_landing(spark, tables.location(data_dir, "landed_archives"))


def _unpack_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    registered_df = archives.get_registered_archives(
        load_registry(spark, data_dir), _read_landed_archives(spark, data_dir)
    )
    return unpack(registered_df, new_folder(spark, "delivery"))


def match_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed files with the source registry, marking each archive as matched, missing or unregistered."""
    return archives.match_sources(
        load_registry(spark, data_dir), _read_landed_archives(spark, data_dir)
    )


def file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SHA-256 digest of each landed file; `copies` above 1 indicates a duplicate download."""
    return archives.file_digests(_read_landed_archives(spark, data_dir))


def scan_zip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all readable archives as strings, with provenance and source row number.

    Archives that produced no rows are listed, with reasons, in the quarantine table of a new output directory.
    """
    delivery = _unpack_delivery(spark, data_dir)
    problems_df = archives.archive_problems(
        delivery.statuses(load_registry(spark, data_dir))
    )
    tables.overwrite(problems_df, OutputLayout(new_folder(spark, "scan")).bad_archives)
    columns = [
        "source_dataset_id",
        "source_row",
        *tables.CSV_COLUMNS,
        "source_file_sha256",
        "ingested_at",
    ]
    return delivery.records.select(*columns)


def archive_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datasets that must be downloaded again, with the failure reason for each archive."""
    return archives.archive_problems(
        _unpack_delivery(spark, data_dir).statuses(load_registry(spark, data_dir))
    )


def job_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job in a new directory and return its manifest."""
    return run_ingest(
        spark, *_get_input_locations(data_dir), new_folder(spark, "ingest")
    )


def job_source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each readable dataset's publisher, title, digest and coverage to a new directory and return the catalog."""
    return run_source_catalog(
        spark, *_get_input_locations(data_dir), new_folder(spark, "catalog")
    )


def job_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the archives in a new directory and return the state summary of the results."""
    output_dir = new_folder(spark, "end-to-end")
    run_stages(spark, *_get_input_locations(data_dir), output_dir)
    return read_state_summary(spark, OutputLayout(output_dir).results)


def job_strict_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages in strict mode in a new directory and return the failure report, which is empty if all pass."""
    output_dir = new_folder(spark, "strict-run")
    with suppress(failures.RejectedInputError):
        run_stages(spark, *_get_input_locations(data_dir), output_dir, strict=True)
    return failures.read_report(spark, OutputLayout(output_dir).failure_report).drop(
        "path", "reason"
    )


def job_archive_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages in a new directory and use the run log to trace each archive to downstream tables and results."""
    output_dir = new_folder(spark, "traced-run")
    run_stages(spark, *_get_input_locations(data_dir), output_dir)
    return trace_archives(spark, output_dir)


def job_delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed archives to a copy of the raw table in a new directory and return the prices that changed."""
    return run_revisions(
        spark,
        tables.location(data_dir, "raw_prices"),
        *_get_input_locations(data_dir),
        new_folder(spark, "revised")
    )
