"""Quality filtering based on each language's character-class and common-word distributions.

Each language has two reference histograms: one of character classes and one of its most common words. A document
is compared with both using Jensen-Shannon distance. Keyword lists, all-caps text, symbol noise and repetition all
skew at least one histogram, so they can be detected in any language without a curated word list.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplestat.llm.rows import join_annotations, unused_column_name, with_struct_fields
from staplestat.llm.text_statistics import (
    CHARACTER_CLASSES,
    count_character_classes,
    jensen_shannon_distance,
    count_duplicate_lines,
    count_repeated_ngram_words,
)
from staplestat.llm.words import Words, iter_text_slices, split_batches, split_words
from staplestat.operators.joins import null_safe_join, materialize_lookup

_REPEAT_NGRAM_SIZE = 3
# Quantize shares to this many steps to bound the memory needed for an exact median.
_SHARE_STEPS = 2000
# Number of batch slices whose word counts a task pre-aggregates before returning them to Spark.
_PIECES_PER_TOTAL = 16

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "class_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. The distance limits are those that apply to a very long document."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.18
    max_word_distance: float = 0.25
    # Short documents diverge through sampling noise alone, so allow this multiple of that divergence as extra margin.
    noise_allowance: float = 1.5


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(vocabulary), ".,;:!?\"'()")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per language and word. Non-alphabetic words are counted under null."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_word = pa.Table.from_batches(partial_counts).group_by(
            ["lang", "word"], use_threads=False
        )
        return by_word.aggregate([("n", "sum")]).to_batches()

    pending = []
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        languages = batch["lang"].dictionary_encode(null_encoding="encode")
        pair_codes = (
            languages.indices.to_numpy()[words.owners()]
            * np.int64(len(words.vocabulary))
            + words.codes
        )
        pair_codes, counts = np.unique(pair_codes, return_counts=True)
        lang_codes, word_codes = np.divmod(pair_codes, len(words.vocabulary))
        normalized = _normalize_words(words.vocabulary)
        word = pc.if_else(pc.utf8_is_alpha(normalized), normalized, None).take(
            word_codes
        )
        pending.append(
            pa.record_batch(
                {
                    "lang": languages.dictionary.take(lang_codes),
                    "word": word,
                    "n": counts,
                }
            )
        )
        if len(pending) == _PIECES_PER_TOTAL:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _char_class_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the language and quantized character-class shares of each non-empty text."""
    for batch in split_batches(batches):
        counts = count_character_classes(batch["text"])
        lengths = counts.sum(axis=1)
        shares = np.rint(_SHARE_STEPS * counts.T / np.maximum(lengths, 1)).astype(
            np.int32
        )
        yield pa.record_batch(
            {"lang": batch["lang"], **dict(zip(CHARACTER_CLASSES, shares))}
        ).filter(lengths > 0)


def build_language_references(docs: DataFrame, n_common_words: int = 20) -> DataFrame:
    """Return one row per `lang` in `docs`, including null, with `class_shares`, `common_words` and `word_counts`.

    Class shares are medians across documents, which makes them robust to outliers. `word_counts` has one more
    entry than `common_words`, holding the total for all other words.
    """
    texts = docs.select(F.col("lang").cast("string"), "text")
    shares = texts.mapInArrow(
        _char_class_shares,
        "lang string, " + ", ".join(f"{name} int" for name in CHARACTER_CLASSES),
    )
    class_histograms = shares.groupBy("lang").agg(
        F.array(*[F.median(name) / _SHARE_STEPS for name in CHARACTER_CLASSES]).alias(
            "class_shares"
        )
    )

    partial_counts = texts.mapInArrow(
        _word_counts, "lang string, word string, n_sum long"
    )
    # Also count every word under null, so the null row holds the language total and ranks first.
    with_totals = partial_counts.withColumn(
        "word", F.explode(F.array_distinct(F.array("word", F.lit(None))))
    )
    counts = with_totals.groupBy("lang", "word").agg(F.sum("n_sum").alias("n"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), F.asc_nulls_first("word"))
    )
    top_words = counts.withColumn("rank", rank).where(
        F.col("rank") <= n_common_words + 1
    )
    word_entry = F.when(F.isnotnull("word"), F.struct("rank", "word", "n"))
    words_by_lang = top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list(word_entry)).alias("common"),
        (2 * F.max("n") - F.sum("n")).alias("others"),
    )
    word_histograms = words_by_lang.select(
        "lang",
        F.col("common.word").alias("common_words"),
        F.array_append("common.n", F.col("others")).alias("word_counts"),
    )
    return null_safe_join(class_histograms, word_histograms, ["lang"])


def _char_class_distances(counts: np.ndarray, shares: pa.Array) -> np.ndarray:
    expected = (
        shares.fill_null([0.0] * len(CHARACTER_CLASSES))
        .flatten()
        .to_numpy()
        .reshape(counts.shape)
    )
    return jensen_shannon_distance(counts, expected)


def _word_distances(words: Words, references: pa.StructArray) -> np.ndarray:
    distances = np.full(len(references), np.nan)
    lang_codes = (
        references.field("lang")
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    has_reference = references.is_valid().to_numpy(zero_copy_only=False)
    normalized = _normalize_words(words.vocabulary)
    doc_indices = words.owners()
    for lang_code in np.unique(lang_codes[has_reference]):
        rows = np.flatnonzero(has_reference & (lang_codes == lang_code))
        reference = references[rows[0]]
        common_words = reference["common_words"].values
        expected = reference["word_counts"].values.to_numpy()
        bins = (
            pc.index_in(normalized, common_words)
            .fill_null(len(common_words))
            .to_numpy()[words.codes]
        )
        counts = np.bincount(
            doc_indices * len(expected) + bins,
            minlength=len(references) * len(expected),
        )
        distances[rows] = jensen_shannon_distance(
            counts.reshape(-1, len(expected))[rows], expected
        )
    return distances


def _compute_metrics(texts: pa.Array, references: pa.StructArray) -> pa.StructArray:
    words = split_words(texts)
    class_counts = count_character_classes(texts)
    metrics = {
        "n_words": words.counts(),
        "word_chars": class_counts.sum(axis=1)
        - class_counts[:, CHARACTER_CLASSES.index("space")],
        "n_symbols": class_counts[:, CHARACTER_CLASSES.index("symbol")],
        "n_dup_lines": count_duplicate_lines(texts),
        "n_repeat_words": count_repeated_ngram_words(words, _REPEAT_NGRAM_SIZE),
        "class_distance": _char_class_distances(
            class_counts, pc.struct_field(references, "class_shares")
        ),
        "word_distance": _word_distances(words, references),
    }
    return pa.StructArray.from_arrays(
        [pa.array(values, from_pandas=True) for values in metrics.values()],
        list(metrics),
    )


def _exceeds_distance_limit(
    distance_col: str, limit: float, n_bins: Column, count_col: str, allowance: float
) -> Column:
    # Expected divergence, in bits, between a sample and the distribution it was drawn from.
    sampling_noise = F.try_divide(n_bins - 1, 8 * math.log(2) * F.col(count_col))
    return F.col(distance_col) ** 2 > limit**2 + allowance * sampling_noise


def evaluate_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compare each full text with its language's row from `build_language_references` and apply the quality rules.

    Adds `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` (words in a trigram repeated within
    the text), `class_distance`, `word_distance`, `base_failed` (too short or too repetitive for a meaningful
    comparison), `reason` (the first failed rule, or null) and `kept`.

    Null or empty texts have zero words and null distances, and fail as too short. Documents with a null language
    share one reference. A language with no reference gets null distances and is checked against the base rules
    only. Rows are evaluated independently, so duplicates get the same result. Empty input returns no rows.
    """

    @F.arrow_udf(_METRICS_SCHEMA)
    def metrics_udf(texts: pa.Array, doc_references: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_metrics(texts[chunk], doc_references[chunk])
                for chunk in iter_text_slices(texts)
            ]
        )

    reference_col = unused_column_name(docs, "_reference")
    lookup = materialize_lookup(
        references.select("lang", F.struct("*").alias(reference_col))
    )
    with_metrics = with_struct_fields(
        join_annotations(docs, lookup, {"lang": F.col("lang").cast("string")}),
        metrics_udf("text", reference_col),
    )

    too_short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    n_classes = F.lit(len(CHARACTER_CLASSES))
    n_word_bins = F.size(F.col(reference_col).word_counts)
    reason = (
        F.when(too_short, "too short")
        .when(repetitive, "repetitive")
        .when(
            _exceeds_distance_limit(
                "class_distance",
                rules.max_class_distance,
                n_classes,
                "word_chars",
                rules.noise_allowance,
            ),
            "characters",
        )
        .when(
            _exceeds_distance_limit(
                "word_distance",
                rules.max_word_distance,
                n_word_bins,
                "n_words",
                rules.noise_allowance,
            ),
            "common words",
        )
    )
    result_columns = {
        "base_failed": too_short | repetitive,
        "reason": reason,
        "kept": reason.isNull(),
    }
    return with_metrics.withColumns(result_columns).drop(reference_col)
