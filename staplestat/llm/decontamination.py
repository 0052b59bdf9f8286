"""Detect benchmark contamination in documents using phrase search over a positional inverted index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staplestat.llm.expressions import word_count
from staplestat.llm.inverted_index import WORD, find_phrases, postings, terms
from staplestat.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    join_annotations,
    document_key,
    unused_column_name,
)
from staplestat.operators.joins import materialize_lookup
from staplestat.sources.scratch import materialize, materialize_compact, temporary_table


def extract_benchmark_phrases(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct n-grams of `width` terms as `phrase_id`, `terms` and the `item_ids` that contain each.

    An item with fewer terms yields one phrase, and an item with no terms yields none.
    """
    items = materialize(
        benchmark.select("item_id", terms("text").alias("words"))
    ).filter(F.size("words") > 0)
    start = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    )
    ngrams = items.withColumn("first", start).select(
        "item_id", F.slice("words", "first", width).alias("terms")
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    phrases = materialize_compact(ngrams.groupBy("terms").agg(item_ids))
    return materialize(phrases.withColumn("phrase_id", F.monotonically_increasing_id()))


def find_benchmark_hits(
    index: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Search a stored index for a benchmark and return each matching document's key, `n_hit` and sorted `item_ids`.

    Matches carry only a hash of their item list. If many items share a preamble, their ids are therefore joined once
    per matching document rather than once per word.
    """
    phrases = extract_benchmark_phrases(benchmark, width).withColumn(
        "list_id", F.xxhash64("item_ids")
    )
    phrase_metadata = materialize_lookup(
        phrases.select("phrase_id", F.size("terms").alias("length"), "list_id")
    )
    item_lists = materialize_lookup(phrases.select("list_id", "item_ids").distinct())
    matches = find_phrases(index, phrases, slop).join(phrase_metadata, "phrase_id")

    end = F.col("start") + F.col("length")
    preceding_window = (
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS)
        .orderBy("start", "phrase_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = F.greatest(
        end - F.greatest("start", F.max(end).over(preceding_window), F.lit(0)), F.lit(0)
    )
    per_list = matches.withColumn("new_words", n_new_words).groupBy(
        *DOCUMENT_KEY_COLUMNS, "list_id"
    )
    with_item_ids = per_list.agg(F.sum("new_words").alias("new_words")).join(
        item_lists, "list_id"
    )
    per_item = with_item_ids.select(
        *DOCUMENT_KEY_COLUMNS,
        "new_words",
        F.posexplode_outer("item_ids").alias("nth", "item")
    )
    return per_item.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sum(F.when(F.coalesce("nth", F.lit(0)) == 0, F.col("new_words"))).alias(
            "n_hit"
        ),
        F.sort_array(F.collect_set("item")).alias("item_ids"),
    )


def _index_and_search(
    docs: DataFrame, benchmark: DataFrame, width: int, slop: int
) -> DataFrame:
    vocabulary = materialize(
        benchmark.select(F.explode(terms("text")).alias("term")).distinct()
    )
    with temporary_table(postings(docs, vocabulary)) as index:
        return materialize_lookup(find_benchmark_hits(index, benchmark, width, slop))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Flag documents that contain `width` consecutive words of a benchmark item (`item_id`, `text`).

    Adds `n_words`, `n_hit` (words covered by any match), `item_ids` and `contaminated`. Matching ignores punctuation
    and ASCII case; `slop` also allows a few inserted or reordered words. Items shorter than `width` must match in
    full. Null and empty texts have no words in either input, and an item with a null id matches but is not listed.

    Each row is evaluated on its own full text, even with null ids or duplicate rows. Empty `docs` returns no rows,
    and an empty benchmark flags none. The index is temporary and covers only the benchmark's terms. To check several
    benchmarks, store all `postings` and use `find_benchmark_hits`.
    """
    annotated = join_annotations(
        docs, _index_and_search(docs, benchmark, width, slop), document_key()
    )
    return annotated.withColumn("n_words", word_count("text", WORD)).withColumns(
        {
            "n_hit": F.least(F.coalesce("n_hit", F.lit(0)), "n_words"),
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": F.isnotnull("n_hit"),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving the columns unchanged."""
    n_hit_column = unused_column_name(docs, "_n_hit")
    hits = _index_and_search(docs, benchmark, width, slop).select(
        *DOCUMENT_KEY_COLUMNS, F.col("n_hit").alias(n_hit_column)
    )
    return (
        join_annotations(docs, hits, document_key())
        .filter(F.isnull(n_hit_column))
        .drop(n_hit_column)
    )
