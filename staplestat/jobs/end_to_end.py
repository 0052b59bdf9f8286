"""Run the ingest, transform, warehouse and analysis stages in order, skipping those that are up to date.

Each stage clears its stamp file on start and writes its input fingerprint to it on success. A stage is skipped while
the fingerprint matches and its outputs exist. An interrupted stage therefore reruns, while changes that other jobs
make to a completed stage's outputs, such as merged corrections, are preserved.
"""

import json
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.jobs.analysis import run_analysis
from staplestat.jobs.ingest import validate_input, run_ingest
from staplestat.jobs.layout import OutputLayout
from staplestat.jobs.transform import read_raw, validate_raw_rows, run_transform
from staplestat.jobs.warehouse import TABLES, Warehouse, run_warehouse
from staplestat.sources import archives, files, tables
from staplestat.sources.delivery import opened
from staplestat.sources.failures import RejectedInputError

STAGES = ("ingest", "transform", "warehouse", "analysis")

logger = logging.getLogger(__name__)


class _Stage(NamedTuple):
    run: Callable[[], object]
    input_fingerprint: Callable[[], list[str]]
    outputs: Sequence[str]
    # Input validation to run in strict mode when the stage is skipped as up to date.
    check: Callable[[], None] = lambda: None


def run_stages(
    spark: SparkSession,
    landing: str,
    registry_path: str,
    output: str,
    only: str | None = None,
    force: bool = False,
    strict: bool = False,
) -> list[str]:
    """Update all stages under `output`, or just the stage named by `only`, and return the stages that ran.

    `force` also reruns up-to-date stages. A stage failure aborts the remaining stages. With `strict`, the first stage
    with invalid input writes all failures to `failure_report`, changes nothing else and raises `RejectedInputError`.
    """
    if only is not None and only not in STAGES:
        raise ValueError(f"Unknown stage {only!r}; choose one of {', '.join(STAGES)}.")
    stages = _build_stages(spark, landing, registry_path, output, strict)
    executed_stages = []
    for name in [only] if only else STAGES:
        stage, stamp_path = stages[name], files.join(
            OutputLayout(output).stage_stamps, f"{name}.json"
        )
        stamp = json.dumps({"inputs": stage.input_fingerprint()})
        previous_stamp = files.read_text(spark, stamp_path)
        if (
            not force
            and stamp == previous_stamp
            and all(files.exists(spark, path) for path in stage.outputs)
        ):
            if strict:
                stage.check()
            logger.info("Stage %s is up to date", name)
            continue
        files.write_text(spark, stamp_path, "")
        try:
            stage.run()
        except RejectedInputError:
            files.write_text(spark, stamp_path, previous_stamp)
            raise
        files.write_text(spark, stamp_path, stamp)
        executed_stages.append(name)
    return executed_stages


def _build_stages(
    spark: SparkSession, landing: str, registry_path: str, output: str, strict: bool
) -> dict[str, _Stage]:
    layout = OutputLayout(output)
    validation_options = {"strict": strict, "report_path": layout.failure_report}

    def read_registry() -> DataFrame:
        return tables.read(spark, registry_path, tables.SOURCE_REGISTRY)

    def read_archives() -> DataFrame:
        return archives.get_registered_archives(
            read_registry(), archives.read_landing(spark, landing)
        )

    def validate_archives() -> None:
        with opened(read_archives()) as delivery:
            validate_input(delivery, read_registry(), layout.failure_report)

    return {
        "ingest": _Stage(
            lambda: run_ingest(
                spark, landing, registry_path, output, **validation_options
            ),
            lambda: [
                _fingerprint_rows(read_registry()),
                _fingerprint_rows(read_archives().select("dataset_id", "sha256")),
            ],
            [layout.raw, layout.manifest],
            validate_archives,
        ),
        "transform": _Stage(
            lambda: run_transform(
                spark, layout.raw, registry_path, output, **validation_options
            ),
            lambda: [
                _fingerprint_rows(read_registry()),
                _fingerprint_files(spark, layout.raw),
            ],
            [layout.long, layout.wide, layout.quality_report],
            lambda: validate_raw_rows(
                read_raw(spark, layout.raw), read_registry(), layout.failure_report
            ),
        ),
        "warehouse": _Stage(
            lambda: run_warehouse(spark, layout.wide, output),
            lambda: [_fingerprint_files(spark, layout.wide)],
            [Warehouse(spark, output).location(name) for name in TABLES],
        ),
        "analysis": _Stage(
            lambda: run_analysis(spark, layout.wide, output, long_path=layout.long),
            lambda: [
                _fingerprint_files(spark, layout.long),
                _fingerprint_files(spark, layout.wide),
            ],
            [layout.results, layout.posthoc, layout.coefficients],
        ),
    }


def _fingerprint_rows(df: DataFrame) -> str:
    """Return an order-independent checksum of all rows."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def _fingerprint_files(spark: SparkSession, table_path: str) -> str:
    """Fingerprint a table's files by path, size and modification time, without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_path)
    )
    return _fingerprint_rows(files_df.select("path", "length", "modificationTime"))
