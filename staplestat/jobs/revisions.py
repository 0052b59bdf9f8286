"""Apply a delivery of revised archives to an existing raw table, and report every price change.

The existing table is never modified. All outputs are determined by the inputs and the first attempt's load time,
so an interrupted run can be completed by rerunning it.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.jobs.layout import OutputLayout
from staplestat.jobs.transform import read_raw, run_transform
from staplestat.operators.cleaning import deduplicate_valid_prices
from staplestat.operators.joins import materialize_lookup
from staplestat.operators.panel import panel_changes, pivot_wide
from staplestat.operators.ranking import with_row_number
from staplestat.session import run_concurrently
from staplestat.sources import archives, files, tables
from staplestat.sources.delivery import opened
from staplestat.sources.run_log import logged_run
from staplestat.sources.scratch import materialize

CHANGES_SCHEMA = (
    "state string, commodity string, date date, change string, "
    "old_retail double, old_wholesale double, new_retail double, new_wholesale double"
)


def run_revisions(
    spark: SparkSession, raw_path: str, landing: str, registry_path: str, output: str
) -> DataFrame:
    """Write the revised raw, long and wide tables under `output`, and return the changed panel rows.

    A dataset is replaced if its archive is readable and the checksum matches none of its existing rows. Its new
    rows follow all existing rows in load order. Datasets that are no longer registered are withdrawn.
    """
    layout = OutputLayout(output)
    if files.qualify_path(spark, raw_path) == files.qualify_path(spark, layout.raw):
        raise ValueError(
            f"{output} holds the stored raw table; give the revised one a folder of its own."
        )
    existing_df = read_raw(spark, raw_path)
    registry_df = tables.read(spark, registry_path, tables.SOURCE_REGISTRY)
    if "row_id" not in existing_df.columns:
        existing_df = _assign_row_ids(existing_df, after=0)

    inputs = {
        str(raw_path): tables.RAW_PRICES,
        layout.loaded_archives: archives.LOADED_ARCHIVES_SCHEMA,
    }
    with logged_run(
        spark, layout.run_log, "revise", inputs, {layout.raw: tables.RAW_PRICES}
    ):
        affected_commodities_df = _revise_raw_table(
            existing_df, archives.read_landing(spark, landing), registry_df, layout
        )
    new_panel_df = run_transform(spark, layout.raw, registry_path, output)

    # Recompute the old panel only for affected commodities; the raw rows of the others are unchanged.
    old_panel_df = pivot_wide(
        deduplicate_valid_prices(
            existing_df.join(affected_commodities_df, "commodity", "left_semi"),
            registry_df,
        )
    )
    tables.overwrite(
        panel_changes(
            old_panel_df,
            new_panel_df.join(affected_commodities_df, "commodity", "left_semi"),
        ),
        layout.price_changes,
    )
    return tables.read(spark, layout.price_changes, CHANGES_SCHEMA)


def _read_load_time(spark: SparkSession, layout: OutputLayout) -> datetime:
    if not files.read_text(spark, layout.revision_time):
        files.write_text(spark, layout.revision_time, datetime.now(UTC).isoformat())
    return datetime.fromisoformat(files.read_text(spark, layout.revision_time))


def _assign_row_ids(records_df: DataFrame, after: int) -> DataFrame:
    """Assign each record a `row_id` greater than `after`, ordered by dataset and source row. IDs may have gaps."""
    last_rows_df = materialize(
        records_df.groupBy("source_dataset_id").agg(
            F.max("source_row").alias("last_row")
        )
    )
    stride = last_rows_df.agg(F.max("last_row")).first()[0] or 0
    dataset_ranks_df = materialize_lookup(
        with_row_number(last_rows_df.drop("last_row"), ["source_dataset_id"], "place")
    )
    row_id = after + (F.col("place") - 1) * stride + F.col("source_row")
    numbered_df = records_df.join(dataset_ranks_df, "source_dataset_id").withColumn(
        "row_id", row_id
    )
    return numbered_df.select(*tables.column_names(tables.RAW_PRICES))


def _plan_dataset_actions(existing_df: DataFrame, statuses_df: DataFrame) -> DataFrame:
    """Return each registered or existing dataset with its archive status and `action`: replaced, kept or withdrawn."""
    checksums_df = materialize(
        existing_df.select("source_dataset_id", "source_file_sha256")
        .distinct()
        .toDF("dataset_id", "sha256")
    )
    flagged_df = statuses_df.join(
        checksums_df.withColumn("is_known", F.lit(True)), checksums_df.columns, "left"
    )
    action = F.when(
        (F.col("status") == "ok") & F.isnull("is_known"), "replaced"
    ).otherwise("kept")
    withdrawn_df = checksums_df.join(statuses_df, "dataset_id", "left_anti").select(
        "dataset_id", F.lit("withdrawn").alias("action")
    )
    return (
        flagged_df.withColumn("action", action)
        .drop("is_known")
        .unionByName(withdrawn_df.distinct(), allowMissingColumns=True)
    )


def _revise_raw_table(
    existing_df: DataFrame,
    landing_df: DataFrame,
    registry_df: DataFrame,
    layout: OutputLayout,
) -> DataFrame:
    """Write the revised raw table, dataset actions and quarantine; return commodities with added or removed rows."""
    spark = existing_df.sparkSession
    with opened(
        archives.get_registered_archives(registry_df, landing_df),
        _read_load_time(spark, layout),
    ) as delivery:
        actions_df = materialize(
            _plan_dataset_actions(existing_df, delivery.statuses(registry_df))
        )
        changed_ids_df = materialize_lookup(
            actions_df.filter("action != 'kept'").select(
                F.col("dataset_id").alias("source_dataset_id")
            )
        )
        removed_df, added_df, rejected_df = (
            df.join(changed_ids_df, "source_dataset_id", "left_semi")
            for df in (existing_df, delivery.accepted, delivery.rejected)
        )
        new_rows_df = _assign_row_ids(
            added_df, after=existing_df.agg(F.max("row_id")).first()[0] or 0
        )
        revised_df = new_rows_df.unionByName(
            existing_df.join(changed_ids_df, "source_dataset_id", "left_anti")
        )
        affected_commodities_df, *_ = run_concurrently(
            spark,
            lambda: materialize_lookup(
                removed_df.select("commodity")
                .union(added_df.select("commodity"))
                .distinct()
            ),
            lambda: tables.overwrite(revised_df, layout.raw),
            lambda: tables.overwrite(actions_df, layout.dataset_actions),
            lambda: tables.overwrite(
                archives.loaded_archives(actions_df.filter("action = 'replaced'")),
                layout.loaded_archives,
            ),
            lambda: tables.overwrite(rejected_df, layout.rejected_records),
            lambda: tables.overwrite(
                archives.archive_problems(actions_df), layout.bad_archives
            ),
        )
    return affected_commodities_df
