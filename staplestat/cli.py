"""Command-line interface with one subcommand per job. Cluster settings come from `spark-submit` as usual."""

import argparse
import datetime
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from staplestat.jobs.analysis import run_analysis
from staplestat.jobs.catalog import run_source_catalog
from staplestat.jobs.end_to_end import STAGES, run_stages
from staplestat.jobs.explore import run_explore, run_selection
from staplestat.jobs.incremental_ingest import run_incremental_ingest
from staplestat.jobs.ingest import run_ingest
from staplestat.jobs.lineage import run_lineage_graph, trace_archives
from staplestat.jobs.merge import run_merge
from staplestat.jobs.revisions import run_revisions
from staplestat.jobs.series import run_series
from staplestat.jobs.serving import (
    run_brief_table,
    run_evidence,
    run_overview,
    run_selection_export,
)
from staplestat.jobs.transform import run_transform
from staplestat.jobs.warehouse import Warehouse, run_warehouse
from staplestat.operators.contracts import ContractError
from staplestat.operators.variance_tests import INTERVENED_COMMODITIES
from staplestat.plans import named_queries
from staplestat.session import build_session
from staplestat.sources import tables
from staplestat.streaming import archive_ingest, monitors, prices
from staplestat.streaming.runtime import (
    await_all,
    read_landing_stream,
    read_table_stream,
)

_MAX_DISPLAY_ROWS = 40

_OPTIONS = {
    "landing": {
        "help": "folder that the registry's paths are relative to, or a .parquet table of files"
    },
    "registry_path": {"help": "Parquet table of the expected datasets"},
    "raw_path": {"help": "Parquet table of raw price rows"},
    "panel_path": {"help": "Parquet table with the wide panel"},
    "feed_path": {"help": "Parquet table of single reports"},
    "selections_path": {"help": "Parquet table of dashboard selections"},
    "states": {"nargs": "*", "help": "names of the selected states"},
    "commodities": {"nargs": "*", "help": "names of the selected commodities"},
    "start": {
        "default": datetime.date.min,
        "type": datetime.date.fromisoformat,
        "help": "first day, as yyyy-mm-dd",
    },
    "end": {
        "default": datetime.date.max,
        "type": datetime.date.fromisoformat,
        "help": "last day, as yyyy-mm-dd",
    },
    "selection_id": {
        "default": 0,
        "type": int,
        "help": "number under which the selection's tables are stored",
    },
    "log": {"help": "JSON Lines file or folder, or a .parquet table of numbered lines"},
    "lines_path": {"help": "Parquet table of numbered log lines"},
    "data_dir": {"help": "folder with the standard tables"},
    "output": {"help": "folder below which the jobs keep their results"},
    "database": {"help": "existing database of the session's catalog"},
    "statement": {
        "help": "Spark SQL over dim_state, dim_commodity, dim_date, fact_price and fact_price_view"
    },
    "name": {
        "choices": named_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "save_to": {
        "default": None,
        "help": "write the result as a new Parquet table here",
    },
    "strict": {
        "default": False,
        "action": "store_true",
        "help": "stop on bad input instead of quarantining it",
    },
    "only": {"default": None, "choices": STAGES, "help": "run just this stage"},
    "force": {
        "default": False,
        "action": "store_true",
        "help": "also run stages that are up to date",
    },
    "intervened": {
        "default": INTERVENED_COMMODITIES,
        "nargs": "+",
        "help": "commodities under government orders",
    },
    "interval": {
        "default": None,
        "help": "keep running and look for input this often, such as '1 minute'",
    },
}


def _build_warehouse(spark: SparkSession, panel_path: str, output: str) -> DataFrame:
    """Build the star schema from a wide panel and return its row counts."""
    return run_warehouse(spark, panel_path, output).row_counts()


def _publish_warehouse(spark: SparkSession, output: str, database: str) -> None:
    """Register the warehouse tables and view in a catalog database."""
    Warehouse(spark, output).publish(database)


def _sql(spark: SparkSession, output: str, statement: str) -> DataFrame:
    """Run a SQL statement against the warehouse."""
    return Warehouse(spark, output).open().sql(statement)


def _run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against a directory containing the standard tables."""
    return named_queries()[name](spark, data_dir)


def _stream_landing(
    spark: SparkSession,
    landing: str,
    registry_path: str,
    output: str,
    interval: str | None,
) -> None:
    """Ingest archives as they arrive in the landing zone."""
    registry = tables.read(spark, registry_path, tables.SOURCE_REGISTRY)
    await_all(
        archive_ingest.start_archive_ingest(
            read_landing_stream(spark, landing), registry, output, interval
        )
    )


def _stream_feed(
    spark: SparkSession,
    feed_path: str,
    panel_path: str,
    output: str,
    interval: str | None,
) -> None:
    """Stream the price feed to update the live panel, latest prices, data quality metrics and outlier alerts."""
    feed = read_table_stream(spark, feed_path, tables.PRICE_FEED)
    history = tables.read(spark, panel_path, tables.PRICE_PANEL)
    await_all(
        prices.start_margin_panel(feed, output, interval)
        + prices.start_latest_change(feed, output, interval)
        + monitors.start_quality_monitor(feed, output, interval)
        + monitors.start_outlier_alerts(feed, history, output, interval)
    )


def _stream_run_log(
    spark: SparkSession, lines_path: str, output: str, interval: str | None
) -> None:
    """Stream the run log to update the status of each job."""
    await_all(
        monitors.start_job_status(
            read_table_stream(spark, lines_path, tables.LOG_LINES), output, interval
        )
    )


_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "run": (
        run_stages,
        ["landing", "registry_path", "output", "only", "force", "strict"],
    ),
    "ingest": (run_ingest, ["landing", "registry_path", "output", "strict"]),
    "ingest-changes": (run_incremental_ingest, ["landing", "registry_path", "output"]),
    "catalog": (run_source_catalog, ["landing", "registry_path", "output"]),
    "revise": (run_revisions, ["raw_path", "landing", "registry_path", "output"]),
    "transform": (run_transform, ["raw_path", "registry_path", "output", "strict"]),
    "warehouse": (_build_warehouse, ["panel_path", "output"]),
    "publish": (_publish_warehouse, ["output", "database"]),
    "merge": (run_merge, ["feed_path", "output"]),
    "analysis": (run_analysis, ["panel_path", "output", "intervened"]),
    "series": (run_series, ["panel_path", "output"]),
    "overview": (run_overview, ["output"]),
    "export": (run_selection_export, ["selections_path", "output"]),
    "explore": (run_explore, ["selections_path", "output"]),
    "select": (
        run_selection,
        ["output", "states", "commodities", "start", "end", "selection_id"],
    ),
    "evidence": (run_evidence, ["output", "save_to"]),
    "brief": (run_brief_table, ["output"]),
    "lineage": (run_lineage_graph, ["log", "output"]),
    "trace": (trace_archives, ["output", "save_to"]),
    "sql": (_sql, ["output", "statement", "save_to"]),
    "query": (_run_query, ["name", "data_dir", "save_to"]),
    "follow-landing": (
        _stream_landing,
        ["landing", "registry_path", "output", "interval"],
    ),
    "follow-feed": (_stream_feed, ["feed_path", "panel_path", "output", "interval"]),
    "follow-log": (_stream_run_log, ["lines_path", "output", "interval"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staplestat", description="Retail margin analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as 'local[8]'; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            flag = "--" + option.removesuffix("_path").replace("_", "-")
            subparser.add_argument(
                flag,
                dest=option,
                required="default" not in _OPTIONS[option],
                **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and save or preview its result. Return exit code 1 on invalid or missing input."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    save_to = options.pop("save_to", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("staplestat").setLevel(logging.INFO)
    try:
        result = job(build_session(master), **options)
    except (ContractError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    if save_to:
        result.write.parquet(save_to)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0
