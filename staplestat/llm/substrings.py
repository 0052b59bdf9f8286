"""Substring deduplication: use recompression to find and remove passages that occur more than once in a corpus.

Identical windows have the same high-level symbol as their *anchor*, and a *range* of about a dozen consecutive
windows shares one anchor. The corpus is therefore compared by range, and ranges with a unique anchor are pruned. If
all ranges with an anchor have the same symbol signature (the `spelling` column), they are verified duplicates.
Per-window signatures are computed and counted only where the ranges differ: at the ends of a shared passage and
around edits. All counts are plain aggregates, so map-side aggregation handles even a billion copies of a passage.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplestat.llm.recompression import find_anchors, recompress, window_signatures
from staplestat.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    join_annotations,
    document_key,
    select_with_key,
    unused_column_name,
    with_struct_fields,
)
from staplestat.llm.words import (
    Words,
    span_coverage_mask,
    iter_text_slices,
    splitmix64,
    split_batches,
    split_words,
)
from staplestat.operators.joins import salted_merge_join
from staplestat.sources.scratch import stage, temporary_table

_WORD_AND_SPACE_PATTERN = re.compile(r"\S+\s*", re.ASCII)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": _SPANS_TYPE,
    }
)
_REMOVAL_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start int, end int>>"


def _build_window_rows(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build one row per position in `starts`, with the document key, the window's word offset and `columns`."""
    doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    key_columns = {name: batch[name].take(doc_indices) for name in DOCUMENT_KEY_COLUMNS}
    value_columns = {name: values.view(np.int64) for name, values in columns.items()}
    return pa.record_batch(
        {**key_columns, "first": starts - words.bounds[doc_indices], **value_columns}
    )


def _window_range_mask(ranges: pa.ListArray, words: Words) -> np.ndarray:
    """Return a mask of the words that start a window in one of their document's `ranges`."""
    flat_ranges = ranges.flatten()
    starts = (
        np.repeat(words.bounds[:-1], ranges.value_lengths().fill_null(0))
        + flat_ranges.field("first").to_numpy()
    )
    return span_coverage_mask(
        starts, starts + flat_ranges.field("n_windows").to_numpy(), len(words.codes)
    )


def _iter_anchor_ranges(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per range of consecutive windows that share the same anchor occurrence."""
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        levels = recompress(words.hashes(), width)
        occurrence_ids, anchor_hashes = find_anchors(levels, width)
        occurrence_ids[
            np.arange(len(anchor_hashes)) + width
            > np.repeat(words.bounds[1:], words.counts())
        ] = -1
        boundaries = np.flatnonzero(np.diff(occurrence_ids, prepend=-1, append=-1))
        is_valid_range = occurrence_ids[boundaries[:-1]] >= 0
        starts, n_windows = (
            boundaries[:-1][is_valid_range],
            np.diff(boundaries)[is_valid_range],
        )
        # The first and last windows both contain the anchor, so together they cover the whole range.
        first_signatures, last_signatures = (
            window_signatures(levels, positions, width)
            for positions in (starts, starts + n_windows - 1)
        )
        range_signatures = (
            splitmix64(first_signatures + n_windows.view(np.uint64)) + last_signatures
        )
        yield _build_window_rows(
            batch,
            words,
            starts,
            n_windows=n_windows,
            anchor=anchor_hashes[starts],
            spelling=range_signatures,
        )


def _iter_window_signatures(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per window in the unverified (`doubtful`) ranges, recompressing only their words."""
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        window_starts = np.flatnonzero(_window_range_mask(batch["doubtful"], words))
        word_indices = np.flatnonzero(
            span_coverage_mask(window_starts, window_starts + width, len(words.codes))
        )
        levels = recompress(words.hashes()[word_indices], width)
        positions = np.searchsorted(word_indices, window_starts)
        anchor_hashes = find_anchors(levels, width)[1][positions]
        yield _build_window_rows(
            batch,
            words,
            window_starts,
            anchor=anchor_hashes,
            spelling=window_signatures(levels, positions, width),
        )


def _find_candidate_ranges(texts: DataFrame, width: int) -> DataFrame:
    """Return the ranges that may contain duplicates. `is_verified` means all their windows are known duplicates."""
    schema = f"{select_with_key(texts).schema.toDDL()}, first long, n_windows long, anchor long, spelling long"
    with temporary_table(
        select_with_key(texts, "text").mapInArrow(
            partial(_iter_anchor_ranges, width), schema
        )
    ) as ranges:
        anchored = ranges.filter("anchor != 0")
        unanchored = ranges.filter("anchor = 0")
        signatures_match = (F.min("spelling") == F.max("spelling")).alias("is_verified")
        shared_anchors = stage(
            anchored.groupBy("anchor")
            .agg(F.count("*").alias("n"), signatures_match)
            .filter("n > 1")
        )
        # Shared anchors grow with the corpus, so they are never broadcast. Hot keys are salted by file name and
        # row index, a combination that is unique even for duplicate rows.
        with_salt = anchored.withColumn(
            "place", F.xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        matched = salted_merge_join(
            with_salt,
            shared_anchors,
            ["anchor"],
            "n",
            ["place"],
            ranges.count(),
            "inner",
        ).drop("n", "place")
        return stage(
            matched.unionByName(
                unanchored.withColumn("is_verified", F.lit(False))
            ).drop("anchor", "spelling")
        )


def _find_repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return the repeated windows per document key, as candidate ranges (`shared`) minus unique windows (`single`)."""
    candidates = _find_candidate_ranges(texts, width)
    range_struct = F.struct("first", "n_windows")
    unverified = (
        candidates.filter("NOT is_verified")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_set(range_struct).alias("doubtful"))
    )
    windows = select_with_key(
        join_annotations(texts, unverified, document_key()).dropna(subset="doubtful"),
        "text",
        "doubtful",
    ).mapInArrow(
        partial(_iter_window_signatures, width),
        f"{select_with_key(texts).schema.toDDL()}, first long, anchor long, spelling long",
    )
    # Only single-row groups are kept, so a per-column max recovers the row. Unlike a struct, it allows hash aggregation.
    location_aggs = [
        F.max(name).alias(name) for name in (*DOCUMENT_KEY_COLUMNS, "first")
    ]
    unique_windows = (
        windows.groupBy("anchor", "spelling")
        .agg(*location_aggs, F.count("*").alias("n_windows"))
        .filter("n_windows = 1")
    )
    is_unique = F.isnull("is_verified")
    range_aggs = [
        F.collect_set(F.when(condition, range_struct)).alias(name)
        for name, condition in (("shared", ~is_unique), ("single", is_unique))
    ]
    return (
        candidates.unionByName(unique_windows, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(*range_aggs)
    )


def _remove_repeated_windows(
    texts: pa.Array,
    candidate_ranges: pa.ListArray,
    unique_ranges: pa.ListArray,
    width: int,
) -> pa.StructArray:
    words = split_words(texts)
    window_starts = np.flatnonzero(
        _window_range_mask(candidate_ranges, words)
        & ~_window_range_mask(unique_ranges, words)
    )
    is_removed = span_coverage_mask(
        window_starts, window_starts + width, len(words.codes)
    )
    results = []
    for text, doc_mask in zip(
        texts.to_pylist(), np.split(is_removed, words.bounds[1:-1])
    ):
        bounds = (
            np.flatnonzero(np.diff(doc_mask, prepend=False, append=False)).tolist()
            if doc_mask.any()
            else []
        )
        if bounds:
            parts = _WORD_AND_SPACE_PATTERN.findall(text)
            text = "".join(
                "".join(parts[start:end])
                for start, end in zip([0, *bounds[1::2]], [*bounds[::2], None])
            )
        results.append(
            (
                text,
                len(doc_mask),
                np.count_nonzero(doc_mask),
                list(zip(bounds[::2], bounds[1::2])),
            )
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove every word covered by a `width`-word window that occurs more than once, within or across documents.

    Duplicates are detected on the original input, and all occurrences are removed. Returns every row with `text`
    replaced by the remaining words, each with its original trailing whitespace, and adds `n_words`, `n_removed` and
    `removed_spans` (zero-based, half-open word ranges). Texts with nothing to remove, including null, empty and short
    ones, are unchanged. Long texts are not truncated. Duplicate rows count as repeats of each other, and ids may be
    null or non-unique. Passages are treated as equal if their 64-bit anchor hashes and signatures both match. Empty
    input returns no rows.
    """
    if width < 1:
        raise ValueError("A window needs at least one word.")

    @F.arrow_udf(_REMOVAL_RESULT_SCHEMA)
    def remove_windows_udf(
        texts: pa.Array, candidate_ranges: pa.Array, unique_ranges: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_repeated_windows(
                    texts[rows], candidate_ranges[rows], unique_ranges[rows], width
                )
                for rows in iter_text_slices(texts)
            ]
        )

    range_cols = unused_column_name(docs, "_shared"), unused_column_name(
        docs, "_single"
    )
    annotated = join_annotations(
        docs,
        _find_repeated_windows(docs.select("doc_id", "text"), width).toDF(
            *DOCUMENT_KEY_COLUMNS, *range_cols
        ),
        document_key(),
    )
    return with_struct_fields(annotated, remove_windows_udf("text", *range_cols)).drop(
        *range_cols
    )
