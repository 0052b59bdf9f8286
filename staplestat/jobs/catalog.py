"""Provenance catalog with the publisher, checksum and record coverage of each dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.functions.prices import RETAIL, WHOLESALE, parse_day_first
from staplestat.jobs.layout import OutputLayout
from staplestat.session import run_concurrently
from staplestat.sources import archives, tables
from staplestat.sources.delivery import Delivery, opened
from staplestat.sources.run_log import logged_run

SOURCE_CATALOG_SCHEMA = (
    "dataset_id bigint, sha256 string, publisher string, title string, commodities array<string>, n_states bigint, "
    "first_date date, last_date date, n_retail bigint, n_wholesale bigint, n_missing bigint"
)
SOURCE_METADATA_SCHEMA = "dataset_id bigint, position bigint, name string, value string"


def _extract_attribution(metadata: DataFrame) -> DataFrame:
    """Return the first 'publisher' and 'title' metadata values per dataset, converting empty strings to null."""
    fields = ("publisher", "title")
    first_values = {
        name: F.min_by("value", F.when(F.col("name") == name, F.col("position")))
        for name in fields
    }
    grouped = metadata.filter(F.col("name").isin(*fields)).groupBy("dataset_id")
    return grouped.agg(
        *[
            F.nullif(value, F.lit("")).alias(name)
            for name, value in first_values.items()
        ]
    )


def _compute_coverage(accepted_df: DataFrame) -> DataFrame:
    """Compute coverage statistics per dataset from the records with a valid date.

    Commodity and state names are collected from per-series aggregates rather than from individual records.
    """
    count_conditions = {
        "n_retail": F.col("market") == RETAIL,
        "n_wholesale": F.col("market") == WHOLESALE,
    }
    count_conditions["n_missing"] = F.isnull("price")
    parsed_df = accepted_df.withColumns(
        {"dataset_id": F.col("source_dataset_id"), "date": parse_day_first("date")}
    )
    series_stats = parsed_df.groupBy("dataset_id", *tables.SERIES_KEY).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *[
            F.count_if(F.isnotnull("date") & condition).alias(name)
            for name, condition in count_conditions.items()
        ],
    )
    return (
        series_stats.filter(F.isnotnull("first_date"))
        .groupBy("dataset_id")
        .agg(
            F.sort_array(F.collect_set("commodity")).alias("commodities"),
            F.size(F.collect_set("state")).cast("long").alias("n_states"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *[F.sum(name).alias(name) for name in count_conditions],
        )
    )


def source_catalog(delivery: Delivery, registry: DataFrame) -> DataFrame:
    """Return one row per readable dataset.

    Datasets without valid records have zero counts, null dates and an empty commodity list.
    """
    loaded_df = archives.loaded_archives(delivery.statuses(registry))
    with_attribution = loaded_df.join(
        _extract_attribution(delivery.metadata), "dataset_id", "left"
    )
    with_coverage = with_attribution.join(
        _compute_coverage(delivery.accepted), "dataset_id", "left"
    ).fillna(0)
    catalog_df = with_coverage.withColumn(
        "commodities", F.coalesce("commodities", F.array())
    )
    return catalog_df.select(*tables.column_names(SOURCE_CATALOG_SCHEMA))


def run_source_catalog(
    spark: SparkSession, landing: str, registry_path: str, output: str
) -> DataFrame:
    """Overwrite the catalog of landed datasets under `output` and return it.

    Also write all metadata entries from every archive, unfiltered, to `source_metadata`.
    """
    layout = OutputLayout(output)
    registry = tables.read(spark, registry_path, tables.SOURCE_REGISTRY)
    inputs = {
        str(landing): tables.CSV_RECORD,
        str(registry_path): tables.SOURCE_REGISTRY,
    }
    outputs = {
        layout.source_catalog: SOURCE_CATALOG_SCHEMA,
        layout.source_metadata: SOURCE_METADATA_SCHEMA,
    }
    with (
        logged_run(spark, layout.run_log, "catalog", inputs, outputs),
        opened(
            archives.get_registered_archives(
                registry, archives.read_landing(spark, landing)
            )
        ) as delivery,
    ):
        run_concurrently(
            spark,
            lambda: tables.overwrite(
                source_catalog(delivery, registry), layout.source_catalog
            ),
            lambda: tables.overwrite(delivery.metadata, layout.source_metadata),
        )
    return tables.read(spark, layout.source_catalog, SOURCE_CATALOG_SCHEMA)
