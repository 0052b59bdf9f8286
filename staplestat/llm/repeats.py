"""Salting of heavily duplicated rows, to spread them across tasks and avoid skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplestat.operators.joins import materialize_lookup, union_all
from staplestat.operators.ranking import with_distributed_row_number
from staplestat.sources.scratch import materialize_with_count

# Maximum number of duplicate rows that may go to a single task without salting.
MAX_REPEATS = 1000

_TEXTS_PER_TASK = 250


def with_row_numbers(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a 1-based `number` ordered by `order_by`, using a distributed sort that also spreads ties across tasks."""
    materialized, n_rows = materialize_with_count(
        df.withColumn("arrival", F.monotonically_increasing_id())
    )
    return with_distributed_row_number(
        materialized, [*order_by, "arrival"], "number", n_rows, _TEXTS_PER_TASK
    ).drop("arrival")


def _find_hot_keys(df: DataFrame, key: Column, most: int) -> DataFrame:
    return (
        df.groupBy(key.alias("identity"))
        .count()
        .filter(F.col("count") > most)
        .select("identity")
    )


def with_duplicate_salt(
    df: DataFrame,
    salt_col: str,
    key: Column | str,
    *content_cols: str,
    most: int = MAX_REPEATS
) -> DataFrame:
    """Add `salt_col`, a unique number for each row in a group of over `most` rows equal in `key` and `content_cols`.

    The salt is null for all other rows, so including it in a hash or sort key does not affect them. Salts are
    materialized to stay stable across later passes and task retries. Unless a key occurs more than `most` times,
    only the keys are scanned.
    """
    if not _find_hot_keys(df, F.xxhash64(key), most).count():
        return df.withColumn(salt_col, F.lit(None).cast("long"))
    row_hash = F.xxhash64(key, *content_cols)
    hot_keys = materialize_lookup(_find_hot_keys(df, row_hash, most))
    keyed = df.select(row_hash.alias("identity"), F.struct("*").alias("row"))
    salted = with_row_numbers(keyed.join(hot_keys, "identity", "left_semi"), "identity")
    unsalted = keyed.join(hot_keys, "identity", "left_anti")
    return union_all([salted, unsalted]).select(
        "row.*", F.col("number").alias(salt_col)
    )
