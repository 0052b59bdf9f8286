"""Helpers for adding result columns to a DataFrame, regardless of its other columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")


def document_key() -> dict[str, Column]:
    """Return a composite key that handles null or duplicate ids. Only rows with the same id and text share a key."""
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's `DOCUMENT_KEY_COLUMNS`, followed by `columns`."""
    return docs.select(
        *[expr.alias(name) for name, expr in document_key().items()], *columns
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns."""
    temp_col = unused_column_name(df, "_record")
    with_struct = df.withColumn(temp_col, struct_expr)
    return with_struct.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_annotations(
    df: DataFrame, annotations: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of `annotations`, which must have at most one row per key.

    `join_keys` maps each key column of `annotations` to an expression over `df`. The join is null-safe, and
    unmatched rows get nulls.
    """
    key_col = unused_column_name(df, "_key")
    annotation_col = unused_column_name(df, "_facts")
    value_cols = [name for name in annotations.columns if name not in join_keys]
    left = df.withColumn(
        key_col, F.struct(*[expr.alias(name) for name, expr in join_keys.items()])
    )
    right = annotations.select(F.struct(*annotations.columns).alias(annotation_col))
    joined = left.join(
        right,
        [
            F.col(key_col)[name].eqNullSafe(F.col(annotation_col)[name])
            for name in join_keys
        ],
        "left",
    )
    return joined.withColumns(
        {name: F.col(annotation_col)[name] for name in value_cols}
    ).drop(key_col, annotation_col)
