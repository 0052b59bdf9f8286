"""Term frequencies per language and source, using single-pass in-memory indexing (Heinz and Zobel, 2003).

Each task reads its texts once and buffers postings in a block. A full block is sorted by term and spilled as one
sorted run per hash shard. Runs are shuffled in pages, so the task merging a shard holds one page per run in memory.
A (lang, term, source) combination has at most one posting per block, so frequent terms and large sources cause no skew.
"""

import heapq
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from staplestat.llm.words import prefix_sums, split_batches, split_words
from staplestat.session import SHUFFLE_PARTITIONS

BLOCK_BYTES = 32 << 20
TERMS_PER_PAGE = 1024

# Byte translation table: lowercase A-Z, map ASCII non-letters to spaces and leave all other bytes unchanged.
_CASE_FOLD_TABLE = bytes(
    (
        code
        if code > 127
        else ord(chr(code).lower() if chr(code) in string.ascii_letters else " ")
    )
    for code in range(256)
)
_PAGES_SCHEMA = (
    "shard int, lang string, first_term binary, terms binary, n_docs array<long>, list_lengths array<int>, "
    "sources array<string>, source_codes array<int>, counts array<long>"
)
_SOURCE_COUNTS_TYPE = pa.list_(pa.struct({"source": pa.string(), "count": pa.int64()}))
_FREQUENCIES_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "term": pa.binary(),
        "n_docs": pa.int64(),
        "total": pa.int64(),
        "postings": _SOURCE_COUNTS_TYPE,
    }
)

# One entry in a sorted run: (term, document frequency, sources, count per source).
TermEntry = tuple[bytes, int, list[str], list[int]]


class _Postings(NamedTuple):
    """One posting per term and (lang, source) group. `terms` holds indices into `vocabulary`."""

    vocabulary: pa.Array
    terms: np.ndarray
    groups: np.ndarray
    counts: np.ndarray
    n_docs: np.ndarray


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values across all `keys`, which must be non-negative."""
    return np.flatnonzero(
        np.any([np.diff(key, prepend=-1) != 0 for key in keys], axis=0)
    )


def _build_postings(texts: pa.Array, groups: np.ndarray) -> _Postings:
    normalized = [
        text.translate(_CASE_FOLD_TABLE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    words = split_words(pa.array(normalized, pa.large_binary()).view(pa.large_string()))
    # Number the documents in group order so that one sort clusters a term's occurrences by both group and document.
    group_order = np.argsort(groups, stable=True)
    keys, term_counts = np.unique(
        words.codes * len(texts) + np.argsort(group_order)[words.owners()],
        return_counts=True,
    )
    terms = (keys // len(texts)).astype(np.int32)
    groups = groups[group_order][keys % len(texts)]
    starts = _run_starts(terms, groups)
    n_docs = np.diff(starts, append=len(keys)).astype(np.int32)
    return _Postings(
        words.vocabulary,
        terms[starts],
        groups[starts],
        np.add.reduceat(term_counts, starts),
        n_docs,
    )


def _build_list_array(
    starts: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(starts, len(values)), values)


def _build_posting_pages(
    block: list[_Postings],
    groups: list[tuple[str, str]],
    n_shards: int,
    page_terms: int,
) -> pa.RecordBatch:
    """Sort a block's postings by shard, language and term, and split them into pages."""
    encoded = (
        pa.concat_arrays([postings.vocabulary for postings in block])
        .view(pa.large_binary())
        .dictionary_encode()
    )
    vocab_order = pc.sort_indices(encoded.dictionary).to_numpy()
    vocabulary = encoded.dictionary.take(vocab_order)
    ranks = np.argsort(vocab_order)[encoded.indices.to_numpy()]
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.int64
    )
    langs, sources = (pa.array(names, pa.string()) for names in zip(*groups))

    vocab_offsets = prefix_sums([len(postings.vocabulary) for postings in block])
    term = np.concatenate(
        [
            ranks[offset + postings.terms]
            for offset, postings in zip(vocab_offsets, block)
        ]
    )
    group, counts, n_docs = map(np.concatenate, list(zip(*block))[2:])
    run = (hashes % n_shards)[term] * len(
        groups
    ) + langs.dictionary_encode().indices.to_numpy()[group]
    order = np.lexsort([term * len(groups) + group, run])
    posting_starts = _run_starts(term[order], group[order])
    counts, n_docs = (
        np.add.reduceat(values[order], posting_starts, dtype=np.int64)
        for values in (counts, n_docs)
    )
    run, term, group = (values[order[posting_starts]] for values in (run, term, group))

    entry_starts = _run_starts(run, term)
    page_entry_starts = _run_starts(
        run[entry_starts], np.arange(len(entry_starts)) // page_terms
    )
    page_starts = entry_starts[page_entry_starts]
    page_ids = np.repeat(
        np.arange(len(page_starts)), np.diff(page_starts, append=len(term))
    )
    page_group_keys, source_codes = np.unique(
        page_ids * len(groups) + group, return_inverse=True
    )
    page_source_starts = _run_starts(page_group_keys // len(groups))
    terms = vocabulary.take(term[entry_starts]).cast(pa.binary())
    return pa.record_batch(
        {
            "shard": (run[page_starts] // len(groups)).astype(np.int32),
            "lang": langs.take(group[page_starts]),
            "first_term": terms.take(page_entry_starts),
            "terms": pc.binary_join(_build_list_array(page_entry_starts, terms), b" "),
            "n_docs": _build_list_array(
                page_entry_starts, np.add.reduceat(n_docs, entry_starts)
            ),
            "list_lengths": _build_list_array(
                page_entry_starts,
                np.diff(entry_starts, append=len(term)).astype(np.int32),
            ),
            "sources": _build_list_array(
                page_source_starts, sources.take(page_group_keys % len(groups))
            ),
            "source_codes": _build_list_array(
                page_starts,
                (source_codes - page_source_starts[page_ids]).astype(np.int32),
            ),
            "counts": _build_list_array(page_starts, counts),
        }
    )


def _iter_posting_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[list[_Postings], list]]:
    """Yield postings for consecutive documents in blocks of about `block_bytes`, with their (lang, source) groups."""
    block, groups, buffered_bytes = [], {}, 0
    for batch in split_batches(batches):
        group_keys = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
        postings = _build_postings(
            batch["text"],
            np.array(
                [groups.setdefault(key, len(groups)) for key in group_keys], np.int32
            ),
        )
        if len(postings.terms):
            block.append(postings)
            buffered_bytes += sum(column.nbytes for column in postings)
        if block and buffered_bytes >= block_bytes:
            yield block, list(groups)
            block, groups, buffered_bytes = [], {}, 0
    if block:
        yield block, list(groups)


def _iter_page_entries(page: pa.StructScalar) -> Iterator[TermEntry]:
    n_docs, lengths, source_names, source_codes, counts = (
        page[name].values.to_numpy(zero_copy_only=False)
        for name in ("n_docs", "list_lengths", "sources", "source_codes", "counts")
    )
    bounds, sources, counts = (
        prefix_sums(lengths).tolist(),
        source_names[source_codes].tolist(),
        counts.tolist(),
    )
    entries = zip(
        page["terms"].as_py().split(b" "), n_docs.tolist(), bounds, bounds[1:]
    )
    return (
        (term, doc_freq, sources[start:end], counts[start:end])
        for term, doc_freq, start, end in entries
    )


def merge_pages(pages: Iterable[Iterator[TermEntry]]) -> Iterator[TermEntry]:
    """K-way merge sorted pages, opening each one lazily. `pages` must be ordered by first term."""
    heap: list[tuple[bytes, int, TermEntry, Iterator[TermEntry]]] = []

    def pop_entries_before(bound: bytes | None) -> Iterator[TermEntry]:
        while heap and (bound is None or heap[0][0] < bound):
            _, page_index, entry, remaining = heap[0]
            yield entry
            if next_entry := next(remaining, None):
                heapq.heapreplace(
                    heap, (next_entry[0], page_index, next_entry, remaining)
                )
            else:
                heapq.heappop(heap)

    for page_index, page in enumerate(pages):
        first_entry = next(page)
        yield from pop_entries_before(first_entry[0])
        heapq.heappush(heap, (first_entry[0], page_index, first_entry, page))
    yield from pop_entries_before(None)


def _iter_frequent_terms(
    batches: Iterator[pa.RecordBatch], min_docs: int
) -> Iterator[tuple]:
    pages = (page for batch in batches for page in batch.to_struct_array())
    for lang, lang_pages in groupby(pages, lambda page: page["lang"].as_py()):
        for term, entries in groupby(
            merge_pages(map(_iter_page_entries, lang_pages)), itemgetter(0)
        ):
            _, n_docs, sources, counts = zip(*entries)
            if sum(n_docs) >= min_docs:
                source_counts = Counter()
                for entry_sources, entry_counts in zip(sources, counts):
                    for source, count in zip(entry_sources, entry_counts):
                        source_counts[source] += count
                yield lang, term, sum(n_docs), source_counts.total(), sorted(
                    source_counts.items()
                )


def term_frequencies(
    docs: DataFrame,
    min_docs: int = 1,
    block_bytes: int = BLOCK_BYTES,
    page_terms: int = TERMS_PER_PAGE,
) -> DataFrame:
    """Return one row per `lang` and `term`, for terms found in at least `min_docs` documents of that language.

    Each row has `n_docs` (document frequency), `total` (total occurrences) and `postings` (the `count` per `source`).
    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A null `text`, `lang` or `source`
    is treated as an empty string. Texts are not truncated, and every row counts as a document regardless of its id.
    Other columns are ignored, and empty input returns no rows. `block_bytes` and `page_terms` limit per-task memory
    and do not affect the result.
    """
    n_shards = int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS))

    def spill_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_posting_pages(block, groups, n_shards, page_terms)
            for block, groups in _iter_posting_blocks(batches, block_bytes)
        )

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(
            enumerate(_iter_frequent_terms(batches, min_docs)),
            lambda row: row[0] // page_terms,
        ):
            yield pa.RecordBatch.from_struct_array(
                pa.array([row for _, row in rows], pa.struct(_FREQUENCIES_SCHEMA))
            )

    filled = docs.select(
        *[
            F.coalesce(name, F.lit("")).alias(name)
            for name in ("lang", "source", "text")
        ]
    )
    shards = filled.mapInArrow(spill_runs, _PAGES_SCHEMA).repartitionById(
        n_shards, "shard"
    )
    merged = shards.sortWithinPartitions("lang", "first_term").mapInArrow(
        merge_runs, from_arrow_schema(_FREQUENCIES_SCHEMA)
    )
    return merged.withColumn("term", F.col("term").cast("string"))
