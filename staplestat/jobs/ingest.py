"""Load every registered archive into the raw table, with provenance, a quarantine and a manifest."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from staplestat.jobs.layout import OutputLayout
from staplestat.session import run_concurrently
from staplestat.sources import archives, failures, tables
from staplestat.sources.archives import archive_problems
from staplestat.sources.delivery import Delivery, opened
from staplestat.sources.run_log import logged_run
from staplestat.sources.scratch import materialize

MANIFEST_SCHEMA = "dataset_id bigint, commodity string, status string, sha256 string, row_count bigint, rejected_rows bigint"

logger = logging.getLogger(__name__)


def validate_input(
    delivery: Delivery, registry_df: DataFrame, report_path: str | None = None
) -> None:
    """Raise `RejectedInputError` if an archive is missing or unreadable, or a record violates the data contract."""
    archive_failures_df = failures.from_archive_problems(
        archive_problems(delivery.statuses(registry_df))
    )
    failures.raise_on_failures(
        "ingest",
        [archive_failures_df, failures.from_rejected_rows(delivery.rejected)],
        report_path,
    )


def run_ingest(
    spark: SparkSession,
    landing: str,
    registry_path: str,
    output: str,
    strict: bool = False,
    ingested_at: datetime | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Overwrite the raw table under `output` with records from the archives in `landing`, and return the manifest.

    Records that violate the data contract and missing or unreadable archives are quarantined. With `strict`, they
    are instead reported at `report_path` and a single error is raised before any output is written.
    """
    layout = OutputLayout(output)
    registry_df = tables.read(spark, registry_path, tables.SOURCE_REGISTRY)
    archives_df = archives.get_registered_archives(
        registry_df, archives.read_landing(spark, landing)
    )
    with opened(archives_df, ingested_at) as delivery:
        manifest_df = materialize(delivery.manifest(registry_df))
        if strict:
            validate_input(delivery, registry_df, report_path)

        inputs = {
            str(landing): tables.CSV_RECORD,
            layout.loaded_archives: archives.LOADED_ARCHIVES_SCHEMA,
            str(registry_path): tables.SOURCE_REGISTRY,
        }
        outputs = {layout.raw: tables.INGESTED_PRICES, layout.manifest: MANIFEST_SCHEMA}
        with logged_run(spark, layout.run_log, "ingest", inputs, outputs):
            run_concurrently(
                spark,
                lambda: tables.overwrite(delivery.accepted, layout.raw),
                lambda: tables.overwrite(delivery.rejected, layout.rejected_records),
                lambda: tables.overwrite(
                    archive_problems(manifest_df), layout.bad_archives
                ),
                lambda: tables.overwrite(
                    archives.loaded_archives(manifest_df), layout.loaded_archives
                ),
            )
            manifest_output_df = manifest_df.select(
                *tables.column_names(MANIFEST_SCHEMA)
            )
            manifest_output_df.write.json(
                layout.manifest, mode="overwrite", ignoreNullFields=False
            )
    logger.info("Ingested %s into %s", landing, layout.raw)
    return spark.read.json(layout.manifest, MANIFEST_SCHEMA)
