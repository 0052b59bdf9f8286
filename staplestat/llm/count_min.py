"""A count-min sketch (Cormode and Muthukrishnan, 2005) whose counters saturate at two.

The sketch never underestimates, so a key with an estimate of one is guaranteed to be unique. It is only used to test
uniqueness, so a counter needs two bits while the sketch is built and one bit afterwards.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staplestat.session import (
    MAX_BROADCAST_BYTES,
    get_size_limit,
    get_target_parallelism,
)

# These settings give a false positive rate of about one in 600 unique keys.
N_ROWS = 3
COUNTERS_PER_KEY = 8

_KEYS_PER_TASK = 1 << 22


def _counter_indices(keys: pa.StructArray, n_bytes: int) -> np.ndarray:
    """Return each key's counter index in each row of an `n_bytes` sketch. A key is two well-mixed 64-bit halves."""
    high, low = (half.to_numpy().view(np.uint64) for half in keys.flatten())
    rows = np.arange(N_ROWS, dtype=np.uint64)[:, None]
    width = 8 * n_bytes // N_ROWS
    return (rows * width + (high + rows * low) % width).astype(np.int64)


def _test_bits(bitmap: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return (bitmap[indices >> 3] >> (indices & 7)) & 1 == 1


def _set_bits(bitmap: np.ndarray, indices: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, indices >> 3, (1 << (indices & 7)).astype(np.uint8))


def _update_sketch(once: np.ndarray, twice: np.ndarray, keys: pa.StructArray) -> None:
    indices, counts = np.unique(_counter_indices(keys, len(once)), return_counts=True)
    _set_bits(twice, indices[(counts > 1) | _test_bits(once, indices)])
    _set_bits(once, indices)


def _cap_key_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep at most two occurrences of each key per batch, so that a hot key cannot skew its shard."""
    for batch in batches:
        halves = np.array([half.to_numpy() for half in batch["key"].flatten()])
        order = np.lexsort(halves)
        keep_mask = np.ones(len(order), bool)
        keep_mask[2:] = (halves[:, order[2:]] != halves[:, order[:-2]]).any(axis=0)
        yield batch.take(order[keep_mask])


def _find_duplicate_candidates(keys: DataFrame, n_keys: int, n_bytes: int) -> DataFrame:
    """Return the keys whose estimate reaches two in a sketch of `n_bytes`, emitting each at least twice.

    The sketch is sharded by key, and each shard is local to its task. A duplicate key reaches an estimate of two by
    its second occurrence, so a single pass is enough.
    """
    keys = keys.toDF("key")
    n_shards = 1 + n_keys // _KEYS_PER_TASK

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, math.ceil(n_bytes / n_shards)), np.uint8)
        for batch in batches:
            _update_sketch(once, twice, batch["key"])
            yield from [batch.filter(~is_definitely_unique(twice, batch["key"]))] * 2

    return (
        keys.mapInArrow(_cap_key_occurrences, keys.schema)
        .repartition(n_shards, "key")
        .mapInArrow(filter_candidates, keys.schema)
    )


def _merge_stripes(stripes: pa.Table) -> pa.Table:
    once, twice = np.zeros((2, len(stripes["once"][0].as_buffer())), np.uint8)
    for bitmaps in zip(stripes["once"], stripes["twice"]):
        other_once, other_twice = (
            np.frombuffer(bitmap.as_buffer(), np.uint8) for bitmap in bitmaps
        )
        twice |= other_twice | (once & other_once)
        once |= other_once
    return pa.table({"start": stripes["start"][:1], "twice": [twice.tobytes()]})


def build_sketch(keys: DataFrame, n_keys: int) -> np.ndarray:
    """Count the `n_keys` rows of a single-column table and return a bitmap of the counters that reached two.

    The sketch grows with the key count up to the broadcast limit. Beyond that, keys are prefiltered in shards and
    only duplicate candidates are inserted, so that unique keys do not saturate the sketch.
    """
    spark = keys.sparkSession
    required_bytes = max(1, N_ROWS * COUNTERS_PER_KEY * n_keys // 8)
    n_bytes = max(1, min(required_bytes, get_size_limit(spark, MAX_BROADCAST_BYTES)))
    if n_bytes < required_bytes:
        keys = _find_duplicate_candidates(keys, n_keys, required_bytes)
    n_tasks = min(1 + n_keys // _KEYS_PER_TASK, get_target_parallelism(spark))
    # Size stripes so that each merge group (one stripe from every task) is as large as a single sketch.
    stripe_bytes = math.ceil(n_bytes / n_tasks)

    def build_partial_sketch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, n_bytes), np.uint8)
        for batch in batches:
            _update_sketch(once, twice, batch.column(0))
        for start in range(0, n_bytes, stripe_bytes):
            stripes = [
                [bitmap[start : start + stripe_bytes].tobytes()]
                for bitmap in (once, twice)
            ]
            yield pa.record_batch([[start], *stripes], ["start", "once", "twice"])

    partial_sketches = keys.coalesce(n_tasks).mapInArrow(
        build_partial_sketch, "start long, once binary, twice binary"
    )
    stripes = sorted(
        partial_sketches.groupBy("start")
        .applyInArrow(_merge_stripes, "start long, twice binary")
        .collect()
    )
    return np.frombuffer(
        b"".join(bits for _, bits in stripes) or bytes(n_bytes), np.uint8
    )


def is_definitely_unique(sketch: np.ndarray, keys: pa.StructArray) -> np.ndarray:
    """Return a mask of the `keys` guaranteed to be unique. The keys must already have been counted in the sketch."""
    return ~_test_bits(sketch, _counter_indices(keys, len(sketch))).all(axis=0)
