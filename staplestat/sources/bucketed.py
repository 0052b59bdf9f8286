"""Read and write bucketed Parquet tables, so windows, aggregations and joins on the bucket key avoid a shuffle.

Spark normally stores the bucket spec in its catalog. This module stores it in the table's folder and creates a catalog
entry only while writing or opening the table, so any session can use the buckets, with or without a metastore.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staplestat.sources import files

_BUCKET_SPEC_FILE = "_buckets.json"


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. The table is external, so its files are kept."""
    table_name = f"staplestat_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def overwrite_bucketed(
    df: DataFrame,
    path: str,
    n_buckets: int,
    keys: Sequence[str],
    sort_by: Sequence[str],
) -> None:
    """Overwrite the table at `path` with one file per bucket, hashed on `keys` and sorted by `keys` and `sort_by`."""
    spark = df.sparkSession
    writer = (
        df.repartition(n_buckets, *keys)
        .write.bucketBy(n_buckets, *keys)
        .sortBy(*keys, *sort_by)
    )
    with _temporary_external_table(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=files.qualify_path(spark, path)
        )
    bucket_spec = {
        "schema": df.schema.toNullable().toDDL(),
        "key": list(keys),
        "buckets": n_buckets,
    }
    files.write_text(
        spark, files.join(path, _BUCKET_SPEC_FILE), json.dumps(bucket_spec)
    )


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `overwrite_bucketed`. Plain Parquet readers also work, but ignore the bucketing."""
    if not (spec_json := files.read_text(spark, files.join(path, _BUCKET_SPEC_FILE))):
        raise FileNotFoundError(f"There is no complete bucketed table at {path}.")
    bucket_spec = json.loads(spec_json)
    bucket_clause = f"CLUSTERED BY ({', '.join(bucket_spec['key'])}) INTO {bucket_spec['buckets']:d} BUCKETS"
    with _temporary_external_table(spark) as table_name:
        ddl = f"CREATE TABLE {table_name} ({bucket_spec['schema']}) USING parquet {bucket_clause} LOCATION :path"
        spark.sql(ddl, {"path": files.qualify_path(spark, path)})
        return spark.table(table_name)
