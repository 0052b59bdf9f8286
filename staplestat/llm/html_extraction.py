"""Extract the main text of web pages, detecting boilerplate with a suffix array over each host's pages.

The token streams of a host's pages are concatenated and their suffixes sorted. Adjacent suffixes that share their
first `min_tokens` tokens (an n-gram) form an interval, and an interval spanning several pages is text repeated within
the host. Blocks covered by repeated text are removed and unique text is kept.

A large host is split into parts, each with its own suffix array, and interval page counts are aggregated per host in
two shuffle rounds. The first sends only a short fingerprint of each n-gram, which shows that most occur on a single
page. The second counts the remaining candidates by their full hash. Repeats are therefore found even if no part
contains them twice, and the result does not depend on how a host is partitioned.
"""

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from staplestat.llm import tallies
from staplestat.llm.expressions import url_host
from staplestat.llm.html_blocks import Block, Page, parse_page
from staplestat.llm.html_layout import MainText, copy_hashes, main_text
from staplestat.llm.repeats import with_duplicate_salt
from staplestat.llm.words import prefix_sums, splitmix64
from staplestat.operators.joins import attach_salted
from staplestat.session import get_target_parallelism
from staplestat.sources.scratch import materialize_with_metrics

# For parallelism, a host is split into up to this many small parts. Past this threshold the parts grow instead, capped
# at one task's share of the total input.
_MANY_PARTS_THRESHOLD = 64
_SMALL_PART_BYTES = 1 << 20
_MIN_SHARE_BYTES = 1 << 17
# Each task aggregates the interval counts for this many bytes of HTML.
_BUCKET_BYTES = 8 << 20
# Fingerprint bits added to log2 of the host's size in bytes, to keep collisions rare.
_SPARE_BITS = 2
# 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class _TokenStream(NamedTuple):
    """A part's pages in deterministic order, as hashed `tokens`. Each block is wrapped in two markup tokens.

    `heads` holds the hash of the n-gram at each position in `starts`, which excludes n-grams that cross a page
    boundary. The pages' `copy_hashes` are appended because they are aggregated per host in the same way.
    """

    rows: pa.Table
    pages: list[Page]
    places: list[list[tuple]]
    tokens: np.ndarray
    block_bounds: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    heads: np.ndarray


def _hash_tokens(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each space-terminated token by summing hashes of its 8-byte chunks and their offsets."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")) + 1
    lengths = np.diff(ends, prepend=0)
    n_chunks = (lengths + 7) >> 3
    chunk_bounds = prefix_sums(n_chunks)
    offsets = 8 * (np.arange(chunk_bounds[-1]) - np.repeat(chunk_bounds[:-1], n_chunks))
    chunks = np.ndarray(len(text), ">u8", text + bytes(8), strides=1)[
        np.repeat(ends - lengths, n_chunks) + offsets
    ]
    chunks = chunks.astype(np.uint64)
    chunks[chunk_bounds[1:] - 1] &= (-1 << 8 * (-lengths & 7)).view(np.uint64)
    return np.add.reduceat(
        splitmix64(chunks + offsets.view(np.uint64) * _HASH_MULTIPLIER),
        chunk_bounds[:-1],
    )


def _build_token_stream(part: pa.Table, depth: int) -> _TokenStream:
    rows = part.sort_by("page")
    decoded = (
        json.loads(tallies.decompress(compressed))
        for compressed in rows["page"].to_pylist()
    )
    pages = [Page([*map(Block._make, blocks)], marks) for blocks, marks in decoded]
    tagged = [
        f"<{block.slot}> {block.text} </{block.slot}> ".encode()
        for page in pages
        for block in page.blocks
    ]
    tokens = _hash_tokens(b"".join(tagged))
    block_bounds = prefix_sums([block.count(b" ") for block in tagged])
    page_bounds = block_bounds[prefix_sums([len(page.blocks) for page in pages])]
    page_indices = np.repeat(np.arange(len(pages)), np.diff(page_bounds))
    starts = np.flatnonzero(
        np.arange(len(tokens)) + depth <= page_bounds[page_indices + 1]
    )

    ngram_hashes = tokens.copy()
    for offset in range(1, depth):
        ngram_hashes[:-offset] = (
            ngram_hashes[:-offset] * _HASH_MULTIPLIER + tokens[offset:]
        )
    content_hashes = [*map(copy_hashes, pages)]
    hashes = np.append(
        ngram_hashes[starts],
        np.array(
            [value for page_hashes in content_hashes for value in page_hashes.values()],
            np.uint64,
        ),
    )
    return _TokenStream(
        rows,
        pages,
        [*map(list, content_hashes)],
        tokens,
        block_bounds,
        starts,
        page_indices[starts],
        hashes,
    )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `tokens` by their first `depth` tokens using prefix doubling (Manber and Myers, 1993).

    Returns the sorted start positions, with ties broken by position, and a mask that is true where a suffix's
    prefix differs from the previous one.
    """
    ranks, prefix_length = tokens + 1, 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = (
            ranks * (ranks.max(initial=0) + 1)
            + np.append(ranks, np.zeros(step, np.int64))[step:]
        )
        prefix_length += step
        starts = np.argsort(keys)
        is_new_prefix = np.diff(keys[starts], prepend=-1) != 0
        if prefix_length == depth:
            interval_offsets = np.cumsum(is_new_prefix) * len(tokens)
            return np.sort(interval_offsets + starts) - interval_offsets, is_new_prefix
        ranks[starts] = np.cumsum(is_new_prefix)


def _count_pages_per_interval(
    stream: _TokenStream, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in `stream.heads` in ascending order, and the number of pages containing each."""
    suffixes, is_new_prefix = build_suffix_array(pd.factorize(stream.tokens)[0], depth)
    ngram_by_position = np.full(len(suffixes), -1)
    ngram_by_position[stream.starts] = np.arange(len(stream.starts))
    ngram_indices = ngram_by_position[suffixes]
    ngram_indices, intervals = (
        ngram_indices[ngram_indices >= 0],
        np.cumsum(is_new_prefix)[ngram_indices >= 0],
    )
    is_first = np.diff(intervals, prepend=0) != 0
    # Suffixes within an interval are in page order, so count only the first suffix from each page.
    n_pages = np.bincount(
        intervals[is_first | (np.diff(stream.owners[ngram_indices], prepend=-1) != 0)]
    )[intervals[is_first]]
    content_hashes, n_copies = np.unique(
        stream.heads[len(stream.starts) :], return_counts=True
    )
    hashes, hash_indices = np.unique(
        np.append(stream.heads[ngram_indices[is_first]], content_hashes),
        return_inverse=True,
    )
    return hashes, np.bincount(hash_indices, np.append(n_pages, n_copies)).astype(
        np.int64
    )


def _block_page_frequencies(
    bounds: np.ndarray, starts: np.ndarray, n_pages: np.ndarray, depth: int
) -> np.ndarray:
    """Return each block's page frequency: the highest page count reached by more than half of its words."""
    frequencies = np.ones(bounds[-1], np.int64)
    lengths = np.diff(bounds)
    for offset in range(depth):
        frequencies[starts + offset] = np.maximum(frequencies[starts + offset], n_pages)
    # Zero each block's two markup tokens so they sort first and are excluded from the median.
    frequencies[bounds[:-1]] = frequencies[bounds[1:] - 1] = 0
    block_indices = np.repeat(np.arange(len(lengths)), lengths)
    scale = frequencies.max(initial=0) + 1
    return (
        np.sort(block_indices * scale + frequencies)[bounds[:-1] + (lengths + 1) // 2]
        % scale
    )


def _iter_main_texts(
    stream: _TokenStream, host_totals: pa.Table, depth: int, host_pages: int
) -> Iterator[MainText]:
    (hash_indices, totals), page_counts = tallies.read_host_totals(
        host_totals
    ), np.ones(len(stream.heads), np.int64)
    page_counts[hash_indices] = totals
    n_pages, n_copies = np.split(
        page_counts[np.unique(stream.heads, return_inverse=True)[1]],
        [len(stream.starts)],
    )
    frequencies = iter(
        _block_page_frequencies(
            stream.block_bounds, stream.starts[n_pages > 1], n_pages[n_pages > 1], depth
        ).tolist()
    )
    copy_counts = iter(n_copies.tolist())
    for page, locations in zip(stream.pages, stream.places):
        yield main_text(
            page,
            [next(frequencies) for _ in page.blocks],
            dict(zip(locations, copy_counts)),
            host_pages,
        )


def _compute_host_sizes(pages: DataFrame, part_bytes: int) -> DataFrame:
    """Compute each host's page count, part count, bucket count and short fingerprint width in bits."""
    page_bytes = F.coalesce(F.octet_length("html"), F.lit(0)) + F.lit(64).cast("long")
    host_stats = pages.groupBy("host").agg(
        F.count("*").alias("host_pages"), F.sum(page_bytes).alias("n_bytes")
    )
    hosts, metrics = materialize_with_metrics(host_stats, n_bytes=F.sum("n_bytes"))
    task_bytes = min(
        part_bytes,
        max(
            _MIN_SHARE_BYTES,
            (metrics["n_bytes"] or 0) // get_target_parallelism(pages.sparkSession),
        ),
    )

    def count_splits(split_bytes: int) -> Column:
        return F.ceil(F.col("n_bytes") / split_bytes)

    n_parts = F.greatest(
        count_splits(task_bytes),
        F.least(count_splits(_SMALL_PART_BYTES), F.lit(_MANY_PARTS_THRESHOLD)),
    )
    n_buckets = count_splits(min(_BUCKET_BYTES, 2 * task_bytes))
    short_bits = F.ceil(F.log2("n_bytes")) + _SPARE_BITS
    return hosts.withColumns(
        {"n_parts": n_parts, "n_buckets": n_buckets, "short_bits": short_bits}
    ).drop("n_bytes")


def _partition_pages(pages: DataFrame, part_bytes: int) -> DataFrame:
    """Parse each page, join its host's size statistics, assign it a `part` and repartition by `host` and `part`."""

    @F.arrow_udf("binary")
    def parse_and_compress(htmls: pa.Array) -> pa.Array:
        serialized = (
            json.dumps(parse_page(html.as_py()), ensure_ascii=False, separators=",:")
            for html in htmls
        )
        return pa.array(
            [tallies.compress(page.encode()) for page in serialized], pa.binary()
        )

    pages_with_host = pages.select(
        "page_id", "url", "html", url_host("url").alias("host")
    )
    salted_pages = with_duplicate_salt(
        pages_with_host, "repeat", "page_id", "url", "html"
    )
    row_hash = F.xxhash64(*salted_pages.columns).alias("identity")
    page = parse_and_compress(F.make_valid_utf8("html")).alias("page")
    parsed_pages = salted_pages.select("page_id", "url", "host", row_hash, page)
    pages_with_sizes = attach_salted(
        parsed_pages,
        _compute_host_sizes(pages_with_host, part_bytes),
        ["host"],
        "host_pages",
        "identity",
    )
    return (
        pages_with_sizes.withColumn("part", F.pmod("identity", "n_parts"))
        .drop("identity")
        .repartition("host", "part")
    )


def extract_main_text(
    pages: DataFrame, min_tokens: int = 6, part_bytes: int = 8 << 20
) -> DataFrame:
    """Extract the main text from each row of `page_id`, `url` and `html`.

    Returns `page_id`, `url`, `text`, `n_chars` and two counts of removed blocks. `text` contains the main text blocks
    in document order, one per line, excluding scripts and hidden elements. `n_repeated_blocks` counts blocks removed
    because most of their words are in n-grams of `min_tokens` tokens repeated within the host: on any other page for
    blocks outside the body, or on most pages for body paragraphs. `n_marked_blocks` counts the other blocks removed
    because they are outside a declared article or the markup identifies them as a menu, advert, comment or similar.
    A class or id alone never removes the container holding the body.

    Null or empty HTML produces empty text, and large pages are never truncated. Null URLs are grouped as one host.
    Duplicate pages and duplicate rows each keep their text. Other columns are ignored, and empty input returns no
    rows. `part_bytes` limits the HTML per suffix array and does not affect the result.
    """
    if min_tokens < 1:
        raise ValueError("A repeat needs at least one token.")

    # All three stages index a part's distinct hashes in ascending order, so the indices match across stages.
    def emit_fingerprints(part: pa.Table) -> pa.Table:
        if part["n_parts"][0].as_py() == 1:
            return tallies.empty_counts_table()
        hashes = np.sort(pd.unique(_build_token_stream(part, min_tokens).heads))
        bits = part["short_bits"][0].as_py()
        return tallies.bucket_counts(
            part, np.arange(len(hashes)), hashes, np.ones_like(hashes), bits
        )

    def emit_candidate_counts(part: pa.Table, host_totals: pa.Table) -> pa.Table:
        hashes, n_pages = _count_pages_per_interval(
            _build_token_stream(part, min_tokens), min_tokens
        )
        is_candidate = n_pages > 1
        is_candidate[tallies.read_host_totals(host_totals)[0]] = True
        return tallies.bucket_counts(
            part,
            np.flatnonzero(is_candidate),
            hashes[is_candidate],
            n_pages[is_candidate],
            64,
        )

    def extract_part_texts(part: pa.Table, host_totals: pa.Table) -> pa.Table:
        stream = _build_token_stream(part, min_tokens)
        columns = zip(
            *_iter_main_texts(
                stream, host_totals, min_tokens, part["host_pages"][0].as_py()
            )
        )
        return pa.table(
            [stream.rows["page_id"], stream.rows["url"], *columns],
            ["page_id", "url", *MainText._fields],
        )

    def aggregate_counts(partial_counts: DataFrame) -> GroupedData:
        return (
            partial_counts.groupBy("host", "bucket")
            .applyInArrow(tallies.add_up, tallies.PARTIAL_COUNTS_SCHEMA)
            .groupBy("host", "part")
        )

    # All three stages reuse the same shuffle output, so each page is parsed and shuffled only once.
    by_part = _partition_pages(pages, part_bytes).groupBy("host", "part")
    fingerprint_totals = aggregate_counts(
        by_part.applyInArrow(emit_fingerprints, tallies.PARTIAL_COUNTS_SCHEMA)
    )
    candidate_totals = aggregate_counts(
        by_part.cogroup(fingerprint_totals).applyInArrow(
            emit_candidate_counts, tallies.PARTIAL_COUNTS_SCHEMA
        )
    )
    texts = by_part.cogroup(candidate_totals).applyInArrow(
        extract_part_texts,
        f"{pages.select('page_id', 'url').schema.toDDL()}, text string, n_repeated_blocks long, n_marked_blocks long",
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_repeated_blocks", "n_marked_blocks"
    )
