"""Aggregate counts across the partitions of a host, using a compact encoding to minimize shuffle size.

Each partition sends its sorted keys, their counts and their local ids to key-range buckets. Each bucket returns the
local ids and totals of the keys whose total exceeds one. Each list is shuffled as a single compressed row with keys
and ids delta-encoded, so counts of one and runs of consecutive ids take almost no space.
"""

import numpy as np
import pyarrow as pa

PARTIAL_COUNTS_SCHEMA = "host string, part long, bucket long, packed binary"

_COMPRESSION_LEVEL = 5
_ARROW_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "part": pa.int64(),
        "bucket": pa.int64(),
        "packed": pa.binary(),
    }
)


def compress(data: bytes) -> bytes:
    return len(data).to_bytes(4) + pa.Codec("zstd", _COMPRESSION_LEVEL).compress(
        data, asbytes=True
    )


def decompress(packed: bytes) -> bytes:
    return pa.decompress(packed[4:], int.from_bytes(packed[:4]), "zstd", asbytes=True)


def _pack(counts: np.ndarray, *sorted_columns: np.ndarray) -> bytes:
    """Compress `counts` and the delta-encoded `sorted_columns`, split into byte planes so that zeros compress well."""
    columns = [
        counts,
        *(
            np.diff(values.astype(np.uint64), prepend=np.uint64(0))
            for values in sorted_columns
        ),
    ]
    planes = (
        np.stack(columns, dtype="<u8", casting="unsafe")
        .view(np.uint8)
        .reshape(len(columns), -1, 8)
    )
    return compress(planes.swapaxes(1, 2).tobytes())


def _unpack(packed: bytes, n_columns: int) -> np.ndarray:
    planes = np.frombuffer(decompress(packed), np.uint8).reshape(n_columns, 8, -1)
    columns = planes.swapaxes(1, 2).copy().view("<u8")[:, :, 0]
    columns[1:] = columns[1:].cumsum(axis=1)
    return columns


def empty_counts_table() -> pa.Table:
    return _ARROW_SCHEMA.empty_table()


def bucket_counts(
    partition: pa.Table,
    local_ids: np.ndarray,
    hashes: np.ndarray,
    counts: np.ndarray,
    key_bits: int,
) -> pa.Table:
    """Split a partition's counts across its host's `n_buckets`, keyed by the top `key_bits` of sorted 64-bit `hashes`."""
    host, partition_id, n_buckets = (
        partition[name][0].as_py() for name in ("host", "part", "n_buckets")
    )
    keys = hashes >> (64 - key_bits)
    buckets, starts = np.unique(
        keys // ((2**key_bits - 1) // n_buckets), return_index=True
    )
    bucket_slices = map(slice, starts, [*starts[1:], None])
    packed = [
        _pack(counts[rows], local_ids[rows], keys[rows]) for rows in bucket_slices
    ]
    return pa.table(
        [[host] * len(packed), [partition_id] * len(packed), buckets.tolist(), packed],
        _ARROW_SCHEMA,
    )


def add_up(bucket: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts by key and return the totals above one for each contributing partition."""
    partial_counts = [_unpack(packed, 3) for packed in bucket["packed"].to_pylist()]
    counts, local_ids, keys = np.concatenate(partial_counts, axis=1)
    key_codes = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_codes, counts).astype(np.uint64)[key_codes]
    split_offsets = np.cumsum([columns.shape[1] for columns in partial_counts])[:-1]
    packed_totals = [
        (
            _pack(part_totals[part_totals > 1], part_local_ids[part_totals > 1])
            if part_totals.max() > 1
            else None
        )
        for part_totals, part_local_ids in zip(
            np.split(totals, split_offsets), np.split(local_ids, split_offsets)
        )
    ]
    return (
        bucket.drop_columns("packed")
        .append_column("packed", pa.array(packed_totals, pa.binary()))
        .drop_null()
    )


def read_host_totals(bucket_totals: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending local ids and host-wide totals of a partition's keys whose total exceeds one."""
    unpacked = [
        _unpack(packed, 2)
        for packed in bucket_totals.sort_by("bucket")["packed"].to_pylist()
    ]
    totals, local_ids = np.concatenate(
        [np.empty((2, 0), np.uint64), *unpacked], axis=1
    ).astype(np.int64)
    return local_ids, totals
