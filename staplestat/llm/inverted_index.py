"""A positional inverted index of a corpus, with phrase and proximity search. Everything here runs in the JVM."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplestat.llm.expressions import lower_ascii
from staplestat.llm.rows import DOCUMENT_KEY_COLUMNS, select_with_key
from staplestat.operators.bloom import BloomFilter
from staplestat.operators.joins import (
    materialize_lookup,
    materialize_lookup_with_metrics,
)
from staplestat.sources.scratch import materialize_compact

# A word is a sequence of ASCII letters, digits and non-ASCII characters. Separators are listed individually so that
# Java uses a lookup table, which is three times as fast as range checks.
WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Number of words per document section. Each section's postings are collected into one row.
_SECTION_WORDS = 4096


def _hash_term(word: Column) -> Column:
    """Return a word's index key: its 64-bit hash after ASCII lowercasing. Longs sort and join faster than strings."""
    return F.xxhash64(lower_ascii(word))


def terms(text: Column | str) -> Column:
    """Tokenize `text` into an ordered array of hashed terms. Null input returns null."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), _hash_term)


def postings(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Build the index table, with a `term`, document key and zero-based `position` for every word occurrence.

    Each partition indexes its own documents and is sorted by term, so the build needs no shuffle and a frequent
    term's posting list is spread across all files. If given, `vocabulary` must contain every `term` that will ever
    be queried, as postings for other terms are pruned.
    """
    words = F.posexplode(F.regexp_extract_all("text", F.lit(WORD), 0)).alias(
        "position", "word"
    )
    index = (
        select_with_key(docs, "text")
        .select(*DOCUMENT_KEY_COLUMNS, words)
        .select(
            _hash_term(F.col("word")).alias("term"), *DOCUMENT_KEY_COLUMNS, "position"
        )
    )
    return (
        index if vocabulary is None else _prefilter_postings(index, vocabulary, "term")
    ).sortWithinPartitions("term")


def _prefilter_postings(
    index: DataFrame, keys: DataFrame, hash_column: str
) -> DataFrame:
    """Keep postings matching `keys` on `hash_column`. A Bloom filter avoids a shuffle but allows false positives."""
    return BloomFilter.of(keys, hash_column, keys.count()).split(index, hash_column)[0]


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per phrase term, with its `offset` in the phrase and its `rarity` rank (1 is the rarest)."""
    phrase_terms = materialize_compact(
        phrases.select("phrase_id", F.posexplode("terms").alias("offset", "term"))
    )
    frequencies = (
        _prefilter_postings(index, phrase_terms, "term").groupBy("term").count()
    )
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    ranked = phrase_terms.join(
        materialize_lookup(frequencies), "term", "left"
    ).withColumn("rarity", F.row_number().over(rarity_window))
    return materialize_compact(ranked.drop("count"))


def _build_pair_patterns(rarest_terms: DataFrame, slop: int) -> DataFrame:
    """Enumerate the orders and distances that `slop` allows for each phrase's two rarest terms.

    `shift` is the offset from the earlier term to the phrase start. A single-term phrase pairs its term with itself.
    """
    rarest, second_rarest = (
        agg_func(F.struct("term", "offset"), "rarity")
        for agg_func in (F.min_by, F.max_by)
    )
    pairs = rarest_terms.groupBy("phrase_id").agg(
        rarest.alias("a"), second_rarest.alias("b")
    )
    expected_gap = F.col("b.offset") - F.col("a.offset")
    gap = F.col("gap")
    return pairs.withColumn(
        "gap", F.explode(F.sequence(expected_gap - slop, expected_gap + slop))
    ).select(
        "phrase_id",
        F.when(gap >= 0, F.col("a.term")).otherwise(F.col("b.term")).alias("earlier"),
        F.when(gap >= 0, F.col("b.term")).otherwise(F.col("a.term")).alias("later"),
        F.abs(gap).alias("distance"),
        (F.greatest(-gap, F.lit(0)) - F.col("a.offset")).alias("shift"),
    )


def _candidates(index: DataFrame, rarest_terms: DataFrame, slop: int) -> DataFrame:
    """Find candidate start positions where a document matches a phrase's two rarest terms.

    The posting lists of all these terms are merged by position, and nearby pairs are joined to the phrase patterns.
    Each posting is therefore shuffled once, regardless of how many phrases share its term.
    """
    patterns, metrics = materialize_lookup_with_metrics(
        _build_pair_patterns(rarest_terms, slop), reach=F.max("distance")
    )
    max_distance = metrics["reach"] or 0

    def pair_with_neighbours(posting: Column, array_index: Column) -> Column:
        def build_pair(other: Column) -> Column:
            distance = (other.position - posting.position).alias("distance")
            return F.struct(
                posting.position.alias("at"),
                posting.term.alias("earlier"),
                other.term.alias("later"),
                distance,
            )

        neighbours = F.slice("postings", array_index + 1, max_distance + 1)
        return F.transform(
            F.filter(
                neighbours,
                lambda other: other.position <= posting.position + max_distance,
            ),
            build_pair,
        )

    sections = F.sequence(
        *[
            F.floor((F.col("position") - lookback) / _SECTION_WORDS)
            for lookback in (max_distance, 0)
        ]
    )
    section_postings = (
        _prefilter_postings(index, rarest_terms, "term")
        .withColumn("section", F.explode(sections))
        .filter("section >= 0")
    )
    sorted_postings = F.sort_array(F.collect_set(F.struct("position", "term"))).alias(
        "postings"
    )
    pairs = F.inline(F.flatten(F.transform("postings", pair_with_neighbours)))
    document_pairs = (
        section_postings.groupBy("document", "section")
        .agg(sorted_postings)
        .select("document", pairs)
    )
    start = (F.col("at") + F.col("shift")).alias("start")
    return (
        document_pairs.join(patterns, ["earlier", "later", "distance"])
        .select("phrase_id", "document", start)
        .distinct()
    )


def _intersect_postings(
    candidates: DataFrame, phrase_terms: DataFrame, term_postings: DataFrame, slop: int
) -> DataFrame:
    """Keep candidates that have a posting within `slop` of the expected position for each of their `phrase_terms`."""
    if slop:
        term_postings = term_postings.withColumn(
            "position",
            F.explode(F.sequence(F.col("position") - slop, F.col("position") + slop)),
        )
    probes = candidates.join(materialize_lookup(phrase_terms), "phrase_id").withColumn(
        "position", F.col("start") + F.col("offset")
    )
    unmatched_probes = probes.join(
        term_postings, ["document", "position", "term"], "left_anti"
    )
    return candidates.join(unmatched_probes, candidates.columns, "left_anti")


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find every occurrence of `phrases` in a stored index, returning `phrase_id`, document key and `start`.

    `phrases` must have `phrase_id` and `terms` columns. The posting lists of each phrase's two rarest terms are
    intersected first. This leaves few candidates, so the long posting lists of common terms are joined only for the
    remaining documents. A nonzero `slop` enables proximity search: each other term may be up to `slop` positions from
    its expected position relative to the rarest term, and `start` may be negative. Empty phrases never match.
    """
    ranked_terms = _rank_terms_by_rarity(index, phrases)
    rarest_terms = ranked_terms.filter("rarity <= 2")
    other_terms = ranked_terms.filter("rarity > 2")
    index = index.withColumn("document", F.struct(*DOCUMENT_KEY_COLUMNS))
    candidates = materialize_compact(_candidates(index, rarest_terms, slop))
    candidate_postings = _prefilter_postings(
        index, candidates.select("document.text_hash"), "text_hash"
    )
    matches = _intersect_postings(
        candidates,
        other_terms,
        _prefilter_postings(candidate_postings, other_terms, "term"),
        slop,
    )
    return matches.select("phrase_id", "document.*", "start")
