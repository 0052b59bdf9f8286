"""A split-block Bloom filter (Putze, Sanders and Singler, 2007), built by an aggregate and probed by a join.

A 64-bit hash selects one block (a row of eight words) and one bit in each word. The filter uses two to four bytes
per key, compared with seventy for a broadcast table of the keys, and has no false negatives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.operators.joins import (
    attach_salted,
    estimate_entry_bytes,
    fits_broadcast,
    null_safe_join,
    materialize_lookup_with_metrics,
    union_all,
)
from staplestat.session import MAX_SYNOPSIS_BYTES, get_size_limit
from staplestat.sources.scratch import materialize

_WORDS = [f"_word_{index}" for index in range(8)]

# The false positive rate is about 0.1% at the target load and about 10% at the maximum load.
_TARGET_KEYS_PER_BLOCK = 32
_MAX_KEYS_PER_BLOCK = 85


def _block(hash_col: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(hash_col), F.lit(n_blocks))


def _bit_masks(hash_col: str) -> dict[str, Column]:
    """Return a single-bit mask for each word, using six bits of the hash as the bit position."""
    positions = (
        F.shiftright(hash_col, 6 * index).bitwiseAND(63).cast("int")
        for index in range(len(_WORDS))
    )
    return {
        word: F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for word, pos in zip(_WORDS, positions)
    }


def _max_blocks(spark: SparkSession) -> int:
    return get_size_limit(spark, MAX_SYNOPSIS_BYTES) // estimate_entry_bytes(
        1 + len(_WORDS)
    )


def max_filter_keys(spark: SparkSession) -> int:
    """Return the maximum number of keys for which a filter within the size limit remains selective."""
    return _max_blocks(spark) * _MAX_KEYS_PER_BLOCK


@dataclass(frozen=True)
class BloomFilter:
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys: DataFrame, hash_col: str, n_keys: int) -> "BloomFilter":
        """Build a filter from the 64-bit column `hash_col`, capped at the size limit; see `max_filter_keys`."""
        n_blocks = max(
            1, min(1 + n_keys // _TARGET_KEYS_PER_BLOCK, _max_blocks(keys.sparkSession))
        )
        word_aggs = [
            F.bit_or(mask).alias(word) for word, mask in _bit_masks(hash_col).items()
        ]
        blocks = keys.groupBy(_block(hash_col, n_blocks).alias("_block")).agg(
            *word_aggs
        )
        return cls(F.broadcast(materialize(blocks)), n_blocks)

    def split(self, df: DataFrame, hash_col: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches, without a shuffle."""
        bit_checks = [
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in _bit_masks(hash_col).items()
        ]
        join_conditions = [
            _block(hash_col, self.n_blocks) == F.col("_block"),
            *bit_checks,
        ]
        # Avoid a semi join: Spark would push it below the hash projection and recompute the hash for each word.
        probed = df.join(self.blocks, join_conditions, "left")
        return tuple(
            probed.filter(check("_block")).drop("_block", *_WORDS)
            for check in (F.isnotnull, F.isnull)
        )


def attach_sparse(
    df: DataFrame, summary: DataFrame, by: Sequence[str], size_col: str, *row_key: str
) -> DataFrame:
    """Left join a summary that covers few of the groups, as `attach_salted` does.

    If the summary is too large to broadcast, a Bloom filter lets definite non-matches skip the shuffle.
    """
    lookup, metrics = materialize_lookup_with_metrics(summary, n_keys=F.count("*"))
    if fits_broadcast(df.sparkSession, metrics["total_bytes"]):
        return null_safe_join(df, lookup, by, "left")
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(df.schema[name].dataType) for name in by]
    )
    bloom_filter = BloomFilter.of(
        lookup.select(key_hash.alias("_hash")), "_hash", metrics["n_keys"]
    )
    candidates, unmatched = bloom_filter.split(
        df.withColumn("_hash", key_hash), "_hash"
    )
    return union_all(
        [attach_salted(candidates, lookup, by, size_col, *row_key), unmatched]
    ).drop("_hash")
