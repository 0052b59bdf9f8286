"""Read and write UTF-8 CSV with a header, in the RFC 4180 dialect that spreadsheets expect, not Spark's default."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staplestat.sources import tables

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the CSV export at `path`, partitioned by the `partition_by` columns.

    Nulls are written as empty fields. The output files follow the DataFrame's existing partitioning and row order.
    """
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **_CSV_OPTIONS
    )
    writer.partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export. CSV cannot distinguish empty strings from nulls, so both are read as null."""
    return (
        spark.read.options(multiLine=True, **_CSV_OPTIONS)
        .csv(path, schema)
        .select(*tables.column_names(schema))
    )
