"""Near-duplicate detection using SimHash (Charikar, 2002).

Fingerprints are deduplicated before comparison, so any number of exact duplicates occupies a single trie leaf.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplestat.llm.components import connected_components
from staplestat.llm.hamming_join import hamming_pairs
from staplestat.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    join_annotations,
    document_key,
    select_with_key,
    unused_column_name,
)
from staplestat.operators.bloom import attach_sparse
from staplestat.operators.joins import attach_salted, materialize_lookup
from staplestat.sources.scratch import materialize_compact

HASH_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    # `bytes.lower` and `bytes.split` only handle ASCII letters and whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint as a long. A bit is set if more than half of the XXH64 shingle hashes set it.

    Shingles are space-joined words with A-Z lowercased, and repeated shingles count each time. A text with fewer than
    `shingle_words` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return fingerprint_udf(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `text_hash`, `fingerprint`, `component_id` (the smallest id in the
    group) and `is_first`, which flags the document with that id. Ties go to the smallest `text_hash`, and null ids
    sort last. Null and blank texts are grouped like any other text, and long texts are not truncated. Other columns
    are ignored, and empty input returns no rows.
    """
    fingerprints = materialize_compact(
        select_with_key(docs, simhash("text", shingle_words).alias("fingerprint"))
    )
    fingerprint_counts = materialize_compact(
        fingerprints.groupBy("fingerprint").count()
    )
    components = connected_components(
        hamming_pairs(fingerprint_counts.select("fingerprint"), max_distance)
    )

    # Most groups are singletons, which can be left out of the lookup tables that are joined back.
    with_roots = fingerprint_counts.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    non_singletons = with_roots.filter("root IS NOT NULL OR count > 1")
    groups = materialize_compact(
        non_singletons.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY_COLUMNS)
    grouped = attach_sparse(
        fingerprints, groups, ["fingerprint"], "count", *DOCUMENT_KEY_COLUMNS
    ).filter(F.isnotnull("root"))
    first_by_root = grouped.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n_docs")
    )
    first_by_fingerprint = attach_salted(
        groups, first_by_root, ["root"], "n_docs", "fingerprint"
    ).drop("root", "n_docs")
    members = attach_sparse(
        fingerprints,
        first_by_fingerprint,
        ["fingerprint"],
        "count",
        *DOCUMENT_KEY_COLUMNS
    )
    first_key = F.coalesce("first", sort_key)
    return members.select(
        *DOCUMENT_KEY_COLUMNS,
        "fingerprint",
        first_key.doc_id.alias("component_id"),
        (first_key == sort_key).alias("is_first")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, the first, per group from `near_duplicate_groups`. Columns are unchanged."""
    keep_col = unused_column_name(docs, "_fate")
    key_col = unused_column_name(docs, "_document")
    key_counts = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "is_first")
        .count()
    )
    duplicate_keys = key_counts.filter("NOT is_first OR count > 1").select(
        *DOCUMENT_KEY_COLUMNS, F.col("is_first").alias(keep_col)
    )
    annotated = join_annotations(
        docs, materialize_lookup(duplicate_keys), document_key()
    )
    exact_duplicates = annotated.filter(F.col(keep_col)).withColumn(
        key_col, F.struct(*document_key().values())
    )
    return (
        annotated.filter(F.isnull(keep_col))
        .union(exact_duplicates.dropDuplicates([key_col]).drop(key_col))
        .drop(keep_col)
    )
