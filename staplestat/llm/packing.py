"""Pack tokenized examples into training sequences using vector bin packing.

Each sequence has a limit on tokens, segments and loss tokens. It is filled using the dot-product heuristic (Panigrahy,
Talwar, Uyeda and Wieder, 2011): among the examples that still fit, pick the one whose demand best matches the
remaining capacity. This pairs long-prompt examples with long-answer ones, and spreads out short examples so that no
sequence reaches its segment limit while it still has token capacity.

Each task packs its own partition, one pool at a time. There is no shuffle, so large sources and duplicate rows cannot
cause skew.
"""

from collections.abc import Collection, Iterable, Iterator
from itertools import accumulate, chain, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staplestat.llm.tokenization import ID_TYPE

# Number of candidate pieces buffered for the heuristic.
POOL_SIZE = 1024

_ID_BYTES = ID_TYPE.itemsize
_TOKENS_PER_BATCH = 1 << 19
# A sequence id is the partition id followed by a counter of this many bits, as in `monotonically_increasing_id`.
_SERIAL_BITS = 33


class SequenceLimits(NamedTuple):
    """Capacity limits for one packed sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


class Piece(NamedTuple):
    """A slice of one example's token ids from offset `start`. `mask` has one byte per token, 1 for loss tokens."""

    doc_id: Any
    start: int
    doc_tokens: int
    ids: bytes
    mask: bytes

    def demand(self) -> tuple[int, int, int]:
        """Return the capacity this piece uses in each `SequenceLimits` dimension."""
        return len(self.mask), 1, self.mask.count(1)

    def part(self, offset: int, max_tokens: int, max_loss_tokens: int) -> "Piece":
        """Return the longest slice starting at `offset` that stays within both limits."""
        mask = self.mask[offset : offset + max_tokens]
        if mask.count(1) > max_loss_tokens:
            mask = mask[
                : np.flatnonzero(np.frombuffer(mask, np.uint8))[max_loss_tokens]
            ]
        ids = self.ids[offset * _ID_BYTES : (offset + len(mask)) * _ID_BYTES]
        return Piece(self.doc_id, self.start + offset, self.doc_tokens, ids, mask)


def _split_example(example: Piece, limits: SequenceLimits) -> Iterator[Piece]:
    offset = 0
    while offset < len(example.mask):
        piece = example.part(offset, limits.tokens, limits.loss_tokens)
        offset += len(piece.mask)
        yield piece


def _pack_from_pool(
    pool: list[Piece],
    limits: SequenceLimits,
    max_padding: int | None,
    max_remaining: int,
) -> Iterator[list[Piece]]:
    """Yield packed sequences, removing their pieces from `pool` until at most `max_remaining` are left."""
    demands = (
        np.array([piece.demand() for piece in pool], float).reshape(-1, 3).T.copy()
    )
    capacity = np.array(limits, float)
    # Normalize demand and free capacity by the sequence capacity, and weight scarcer resources more heavily.
    weights = demands.sum(axis=1) / capacity**3
    while len(pool) > max_remaining:
        free_capacity, sequence = capacity.copy(), []
        while pool and free_capacity[0] and free_capacity[1]:
            pool_demands = demands[:, : len(pool)]
            scores = (weights * free_capacity) @ pool_demands
            fits = (pool_demands[0] <= free_capacity[0]) & (
                pool_demands[2] <= free_capacity[2]
            )
            best = (scores * fits).argmax()
            if fits[best]:
                piece, pool[best], demands[:, best] = (
                    pool[best],
                    pool[-1],
                    pool_demands[:, -1],
                )
                pool.pop()
            elif (
                max_padding is not None
                and free_capacity[0] > max_padding
                and free_capacity[2]
            ):
                best = scores.argmax()
                piece = pool[best].part(0, int(free_capacity[0]), int(free_capacity[2]))
                pool[best] = pool[best].part(
                    len(piece.mask), limits.tokens, limits.loss_tokens
                )
                demands[:, best] = pool[best].demand()
            else:
                break
            sequence.append(piece)
            free_capacity -= piece.demand()
        yield sequence


def place(
    examples: Iterable[Piece],
    limits: SequenceLimits,
    max_padding: int | None = None,
    pool_size: int = POOL_SIZE,
) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence. The pool is refilled when half empty so the heuristic always has candidates."""
    pool: list[Piece] = []
    for example in examples:
        for piece in _split_example(example, limits):
            if len(piece.mask) == limits.tokens:
                yield [piece]
                continue
            pool.append(piece)
            if len(pool) >= pool_size:
                yield from _pack_from_pool(pool, limits, max_padding, pool_size // 2)
    yield from _pack_from_pool(pool, limits, max_padding, 0)


def _iter_examples(batch: pa.RecordBatch) -> Iterator[Piece]:
    for doc_id, ids, mask in zip(
        batch["doc_id"].to_pylist(), batch["ids"], batch["loss_mask"]
    ):
        ids = ids.as_py() or b""
        mask = mask.as_py() if mask.is_valid else b"\1" * (len(ids) // _ID_BYTES)
        if len(mask) * _ID_BYTES != len(ids) or mask.translate(None, b"\0\1"):
            raise ValueError(
                f"Example {doc_id} needs whole ids, and a byte of 0 or 1 in its loss mask for each."
            )
        yield Piece(doc_id, 0, len(mask), ids, mask)


def _serialize_sequence(
    pieces: list[Piece], length: int, pad_bytes: bytes
) -> tuple[bytes, bytes, list[tuple]]:
    ids = b"".join(piece.ids for piece in pieces)
    mask = b"".join(piece.mask for piece in pieces)
    offsets = accumulate((len(piece.mask) for piece in pieces), initial=0)
    segments = [
        (
            piece.doc_id,
            piece.start,
            len(piece.mask),
            piece.doc_tokens,
            offset,
            piece.mask.count(1),
        )
        for piece, offset in zip(pieces, offsets)
    ]
    return ids + pad_bytes * (length - len(mask)), mask.ljust(length, b"\0"), segments


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    max_padding: int | None = None,
    pad_id: int = 0,
    unpadded_lengths: Collection[int] = (),
) -> DataFrame:
    """Pack the result of `tokenize` into one row per sequence: `sequence_id`, `input_ids`, `loss_mask` and `segments`.

    Each segment has `doc_id`, `start` and `length` within the example's `doc_tokens` ids, its `offset` in the sequence
    and its `loss_tokens`. Every token belongs to exactly one segment. An example is split only if it exceeds a limit
    on its own or, if `max_padding` is set, to fill a sequence that has more free tokens than that but cannot fit a
    whole piece. Sequences are padded to `limits.tokens` with `pad_id` unless their length is in `unpadded_lengths`.
    Padding is masked out of the loss.

    Examples with null or empty ids are skipped, a null `doc_id` is preserved, and duplicate rows are packed separately.
    Other columns are ignored, and empty input returns no sequences. Ties are broken by document id and token order, so
    the result depends on partitioning but is deterministic across task retries.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1.")
    segment_fields = (
        "start long, length long, doc_tokens long, offset long, loss_tokens long"
    )
    segments_type = (
        f"array<struct<doc_id {dict(examples.dtypes)['doc_id']}, {segment_fields}>>"
    )
    schema = StructType.fromDDL(
        f"sequence_id long, input_ids binary, loss_mask binary, segments {segments_type}"
    )
    row_type = pa.struct(to_arrow_schema(schema))
    pad_bytes = np.array(pad_id, ID_TYPE).tobytes()

    def build_row(sequence_id: int, pieces: list[Piece]) -> tuple:
        length = sum(len(piece.mask) for piece in pieces)
        return sequence_id, *_serialize_sequence(
            pieces, length if length in unpadded_lengths else limits.tokens, pad_bytes
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        sequences = place(
            chain.from_iterable(map(_iter_examples, chain([first_batch], batches))),
            limits,
            max_padding,
        )
        numbered = enumerate(
            sequences, first_batch["partition"][0].as_py() << _SERIAL_BITS
        )
        while rows := [
            build_row(*sequence)
            for sequence in islice(numbered, 1 + _TOKENS_PER_BATCH // limits.tokens)
        ]:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    sorted_examples = examples.select(
        "doc_id", "ids", "loss_mask"
    ).sortWithinPartitions("doc_id", "ids", "loss_mask")
    return sorted_examples.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_partition, schema
    )
