"""Table schemas and helpers for reading and writing Parquet."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staplestat.sources import files

CSV_COLUMNS = ("date", "state", "market", "commodity", "price", "unit", "note")
CSV_RECORD = ", ".join(f"{name} string" for name in CSV_COLUMNS)
PROVENANCE = "source_dataset_id bigint, source_file_sha256 string, ingested_at string"

# Raw tables record load order either as a global row ID or as a row number within each dataset.
RAW_PRICES = f"row_id bigint, {CSV_RECORD}, {PROVENANCE}"
INGESTED_PRICES = f"source_row bigint, {CSV_RECORD}, {PROVENANCE}"

LONG_PRICES = (
    f"date date, state string, market string, commodity string, price double, unit string, {PROVENANCE}, "
    "price_missing boolean, price_outlier boolean, price_normalized double"
)
PRICE_PANEL = "state string, commodity string, date date, retail_price double, wholesale_price double"
WIDE_PRICES = f"{PRICE_PANEL}, margin_pct double"
PRICE_FEED = (
    "report_id bigint, received_at timestamp, date date, state string, market string, commodity string, "
    "price double, unit string"
)
SOURCE_REGISTRY = "dataset_id bigint, commodity string, zip_path string"
LANDED_ARCHIVES = "path string, modified_at timestamp, content binary"
STATE_REGISTER = "state string, valid_from date, valid_to date, split_from string, merged_into string"
INTERVENTIONS = "intervention_id bigint, commodity string, kind string, start_date date, end_date date"
SELECTIONS = "selection_id bigint, states array<string>, commodities array<string>, date_start date, date_end date"
LOG_LINES = "line_no bigint, line string"

STANDARD_TABLES = {
    "raw_prices": RAW_PRICES,
    "price_panel": PRICE_PANEL,
    "price_feed": PRICE_FEED,
    "source_registry": SOURCE_REGISTRY,
    "landed_archives": LANDED_ARCHIVES,
    "state_register": STATE_REGISTER,
    "interventions": INTERVENTIONS,
    "selections": SELECTIONS,
    "lineage_log": LOG_LINES,
}

SERIES_KEY = ("state", "commodity")
PANEL_KEY = (*SERIES_KEY, "date")
LONG_KEY = ("date", "state", "market", "commodity")

_SORTED_PAGE_ROWS = 1024


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string."""
    return StructType.fromDDL(schema).fieldNames()


def location(data_dir: str, name: str) -> str:
    """Return the path of a standard table in `data_dir`, which may be a Parquet file or directory."""
    return files.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table from `data_dir` by name."""
    return read(spark, location(data_dir, name), STANDARD_TABLES[name])


def read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with exactly the columns of `schema`, in schema order regardless of partitioning."""
    return spark.read.schema(schema).parquet(path).select(*column_names(schema))


def spread(scan_df: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition a plain file scan across all cores if it would leave at least half of them idle.

    Spark splits scans by compressed size, so a small file that is expensive to process would run as a single
    task. A scan that already has enough partitions is returned unchanged.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(cores, *key_columns)
        if scan_df.rdd.getNumPartitions() <= cores // 2
        else scan_df
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table like `read`, or return an empty DataFrame if it does not exist yet."""
    return (
        read(spark, path, schema)
        if files.exists(spark, path)
        else from_rows(spark, [], schema)
    )


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark can read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def parquet_writer(
    rows: DataFrame, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Build a writer. `sort_by` sorts each file and uses small pages, enabling page skipping on its first column."""
    if not sort_by:
        return rows.write.partitionBy(*partition_by)
    writer = rows.sortWithinPartitions(*partition_by, *sort_by).write.partitionBy(
        *partition_by
    )
    return writer.option("parquet.page.row.count.limit", _SORTED_PAGE_ROWS)


def overwrite(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite an entire Parquet table.

    `rebalance` splits large partitions across tasks and coalesces small ones, producing fewer, evenly sized
    files. Disable it if each task already holds its own output partition.
    """
    if partition_by and rebalance:
        rows = rows.hint("rebalance", *partition_by)
    parquet_writer(rows, partition_by, sort_by).option(
        "partitionOverwriteMode", "static"
    ).parquet(path, "overwrite")
