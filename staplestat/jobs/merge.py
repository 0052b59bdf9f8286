"""Merge new dates, late-arriving reports and corrections into the existing star schema without rebuilding it.

The most recently received report determines each price. A ledger alongside the fact table records that report for
every merged date, so out-of-order reports in later batches and repeated merges are no-ops. The ledger is written
before the fact table and every step is idempotent, so an interrupted merge can be completed by rerunning it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.functions.prices import margin, utc_day, year_month
from staplestat.jobs.layout import OutputLayout
from staplestat.jobs.warehouse import TABLES, Warehouse
from staplestat.operators import star
from staplestat.operators.contracts import usable_report_contract, wide_contract
from staplestat.operators.feed import REPORT_COLUMNS, deduplicate_reports
from staplestat.operators.panel import PRICE_COLUMNS, has_any_price
from staplestat.session import run_concurrently
from staplestat.sources import files, tables
from staplestat.sources.run_log import logged_run
from staplestat.sources.scratch import materialize, temporary_table
from staplestat.sources.upsert import PartitionedTable

_PANEL_KEY = list(tables.PANEL_KEY)
_FACT_KEY = ("date", "state_id", "commodity_id")


def run_merge(spark: SparkSession, feed_path: str, output: str) -> DataFrame:
    """Merge a table of reports into the warehouse under `output`; return the result of `read_merged_facts`.

    Only the affected partitions are read and rewritten. The first merge after a build also scans for and deletes
    fact rows with no price. Invalid reports are quarantined.
    """
    layout = OutputLayout(output)
    warehouse = Warehouse(spark, output)
    feed_df = tables.read(spark, feed_path, tables.PRICE_FEED)
    outputs = {warehouse.location(name): schema for name, schema in TABLES.items()}
    with (
        logged_run(
            spark, layout.run_log, "merge", {str(feed_path): tables.PRICE_FEED}, outputs
        ),
        temporary_table(_compute_daily_changes(warehouse, feed_df)) as changes_df,
    ):
        # Only the changed rows need validation: all other fact rows are unmodified and have different keys.
        wide_contract().enforce(
            changes_df.select(*tables.column_names(tables.WIDE_PRICES))
        )
        run_concurrently(
            spark,
            lambda: _quarantine_invalid_reports(feed_df, layout.unusable_reports),
            lambda: warehouse.merge_ledger.upsert(changes_df, _PANEL_KEY),
            *[
                lambda name=name: _add_dimension_members(
                    warehouse, changes_df.filter(has_any_price()), name
                )
                for name in _PANEL_KEY
            ],
        )
        facts_df = star.build_fact_table(
            changes_df, warehouse.table("dim_state"), warehouse.table("dim_commodity")
        )
        _upsert_facts(warehouse.facts, facts_df)
    return read_merged_facts(warehouse)


def read_merged_facts(warehouse: Warehouse) -> DataFrame:
    """Return the facts with dimension names and their merge outcome in `origin`: 'kept', 'updated' or 'inserted'."""
    facts_df = warehouse.open().view().select(*_PANEL_KEY, *star.MEASURES)
    return facts_df.join(
        warehouse.merge_ledger.read().select(*_PANEL_KEY, "origin"), _PANEL_KEY, "left"
    ).fillna({"origin": "kept"})


def _upsert_facts(table: PartitionedTable, changes_df: DataFrame) -> None:
    """Upsert changed fact rows and delete those with no price.

    Merges never add rows without a price, so existing ones are cleaned up only once. A marker file records the
    cleanup, and rebuilding the table clears the marker.
    """
    marker_path = files.join(table.path, "_ALL_PRICED")
    if not files.exists(table.spark, marker_path):
        changes_df = changes_df.unionByName(
            table.read().filter(F.isnull("retail_price") & F.isnull("wholesale_price"))
        )
    table.upsert(materialize(changes_df), _FACT_KEY, keep=has_any_price())
    files.write_text(table.spark, marker_path, "")


def _compute_daily_changes(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Return the updated ledger entry and prices for each panel key with a valid report."""
    reports_df = materialize(
        deduplicate_reports(feed_df, F.max).withColumn("year_month", year_month())
    )
    ledger = warehouse.merge_ledger
    fact_table = warehouse.facts
    commodities_df = warehouse.table("dim_commodity")
    previous_names = {name: f"earlier_{name}" for name in REPORT_COLUMNS.values()}
    previous_reports_df = (
        ledger.current_rows(ledger.partitions_of(reports_df))
        .drop("year_month")
        .withColumnsRenamed(previous_names)
    )
    existing_facts_df = (
        fact_table.current_rows(
            fact_table.partitions_of(reports_df.join(commodities_df, "commodity"))
        )
        .join(warehouse.table("dim_state"), "state_id")
        .join(commodities_df, "commodity_id")
        .select(
            *_PANEL_KEY, *PRICE_COLUMNS.values(), F.lit("updated").alias("first_origin")
        )
    )
    latest_report_exprs = {
        name: F.greatest(name, previous_name)
        for name, previous_name in previous_names.items()
    }
    price_exprs = {
        PRICE_COLUMNS[market]: F.when(
            F.isnull(name), F.col(PRICE_COLUMNS[market])
        ).otherwise(F.col(f"{name}.price"))
        for market, name in REPORT_COLUMNS.items()
    }
    return (
        reports_df.join(previous_reports_df, _PANEL_KEY, "left")
        .join(existing_facts_df, _PANEL_KEY, "left")
        .withColumns(
            {
                **latest_report_exprs,
                "origin": F.coalesce("origin", "first_origin", F.lit("inserted")),
            }
        )
        .withColumns(price_exprs)
        .withColumn("margin_pct", margin())
        .drop("first_origin", *previous_names.values())
    )


def _add_dimension_members(warehouse: Warehouse, df: DataFrame, column: str) -> None:
    table_name = f"dim_{column}"
    dimension_df = warehouse.table(table_name)
    new_values_df = materialize(
        df.select(column).distinct().join(dimension_df, column, "left_anti")
    )
    if new_values_df.isEmpty():
        return
    if column == "date":
        members_df = star.build_date_dimension(new_values_df)
    else:
        members_df = star.build_name_dimension(
            new_values_df,
            column,
            last_id=dimension_df.agg(F.max(f"{column}_id")).first()[0] or 0,
        )
    warehouse.extend_dimension(table_name, members_df)


def _quarantine_invalid_reports(feed_df: DataFrame, path: str) -> None:
    invalid_df = (
        usable_report_contract().rejected(feed_df).dropDuplicates(["report_id"])
    )
    invalid_df = materialize(
        invalid_df.withColumn("received_year", F.year(utc_day("received_at")))
    )
    PartitionedTable(
        feed_df.sparkSession, path, invalid_df.schema.toDDL(), "received_year"
    ).upsert(invalid_df, ["report_id"])
