"""Log-odds of word stems between toxic and clean documents, under a Dirichlet prior.

A stem is either a whole word or a prefix that matches all longer words. Stem selection is supervised: a stem is kept
if it is strongly associated with toxic documents, remains significant given the number of stems tested, and is not
already explained by longer stems that extend it. One entry therefore covers all inflections of an insult, in any
language, without a stemmer.
"""

import math
import warnings
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplestat.llm.words import Words, split_batches, split_words
from staplestat.operators.bloom import attach_sparse
from staplestat.session import MAX_SYNOPSIS_BYTES, get_size_limit
from staplestat.sources.scratch import materialize, materialize_with_metrics, stage

N_FOLDS = 3
STEM_LENGTHS = range(3, 13)

# Prior pseudocount per stem, split between the classes in proportion to their sizes.
PRIOR_COUNT = 2.0
# Minimum log-likelihood ratio for a stem. About one stem in a million reaches it by chance.
MIN_EVIDENCE = 11.0
# Minimum ratio of a stem's frequency in toxic documents to that in clean ones. With many labels even a weak
# association is significant, but it indicates a language or topic rather than abuse.
MIN_ODDS = 5.0

# Estimated memory per stem character in a task's `Lexicon`.
_BYTES_PER_CHARACTER = 110

_COUNT_COLUMNS = [[f"n_{fold}_{label}" for label in (0, 1)] for fold in range(N_FOLDS)]


def tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase tokens of Unicode letters, marks and digits."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


@dataclass(frozen=True)
class Lexicon:
    """An in-memory lookup table of log-odds by stem.

    `log_odds` has one column per entry in `stems` and a final default column for unmatched tokens. Row f is trained
    with fold f held out, and row `N_FOLDS` on all folds. A stem with a trailing space matches a whole word.
    """

    stems: pa.Array
    log_odds: np.ndarray
    # Maps each stem to its column index. Prefixes that are not stems themselves map to the default column.
    beginnings: dict[str, int]

    @classmethod
    def of(
        cls, entries: Sequence[dict], default_log_odds: Sequence[float]
    ) -> "Lexicon":
        """Build a lexicon from the collected rows of a `StoredLexicon`."""
        stems = [entry["stem"] for entry in entries]
        prefix_index = {
            stem[:length]: len(stems) for stem in stems for length in STEM_LENGTHS
        }
        log_odds = np.array(
            [*(entry["log_odds"] for entry in entries), default_log_odds]
        ).T
        return cls(
            pa.array(stems, pa.string()),
            log_odds,
            prefix_index | dict(zip(stems, range(len(stems)))),
        )

    def columns(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the `log_odds` column index of each word's longest matching stem."""
        terminated = pc.binary_join_element_wise(vocabulary.cast(pa.string()), " ", "")
        columns = np.full(len(terminated), len(self.stems))
        rows = np.arange(len(terminated))
        word_lengths = pc.utf8_length(vocabulary).to_numpy()
        for length in STEM_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(
                terminated, 0, length
            ).dictionary_encode()
            distinct = prefixes.dictionary.to_numpy(zero_copy_only=False)
            matches = np.array(
                [self.beginnings.get(prefix, -1) for prefix in distinct], np.int64
            )[prefixes.indices.to_numpy()]
            is_stem = (
                (matches >= 0)
                & (matches < len(self.stems))
                & (word_lengths[rows] != length)
            )
            columns[rows[is_stem]] = matches[is_stem]
            terminated = terminated.filter(matches >= 0)
            rows = rows[matches >= 0]
        return columns


class StoredLexicon(NamedTuple):
    """A lexicon too large to broadcast.

    `entries` holds each `stem` and its per-fold `log_odds`. `others` holds the defaults for unmatched tokens.
    """

    entries: DataFrame
    others: list[float]

    def entries_by_text(self, texts: DataFrame) -> DataFrame:
        """Return, per `text_hash`, the `entries` for the longest matching stem of each word in `text`."""

        @F.arrow_udf("array<string>")
        def tokenize_udf(texts: pa.Array) -> pa.Array:
            words = tokenize(texts)
            return pa.ListArray.from_arrays(
                words.bounds, words.vocabulary.take(words.codes)
            )

        word = F.explode(F.array_distinct(tokenize_udf("text"))).alias("word")
        text_words = stage(texts.select(F.xxhash64("text").alias("text_hash"), word))
        matches = (
            _explode_stems(text_words.groupBy("word").count())
            .join(self.entries, "stem")
            .groupBy("word", "count")
        )
        longest_matches = matches.agg(
            F.max_by(F.struct("stem", "log_odds"), "length").alias("entry")
        )
        matched_words = attach_sparse(
            text_words, longest_matches, ["word"], "count", "text_hash"
        ).filter(F.isnotnull("entry"))
        return matched_words.groupBy("text_hash").agg(
            F.collect_set("entry").alias("entries")
        )


def _explode_stems(words: DataFrame) -> DataFrame:
    """Explode each `word` into one row per candidate `stem`, with its `length`."""
    max_length = F.greatest(
        F.least(F.length("word") + 1, F.lit(STEM_LENGTHS[-1])), F.lit(STEM_LENGTHS[0])
    )
    prefixes = words.withColumn(
        "length", F.explode(F.sequence(F.lit(STEM_LENGTHS[0]), max_length))
    )
    stem = F.left(F.concat("word", F.lit(" ")), "length")
    return prefixes.filter(F.col("length") != F.length("word")).withColumn("stem", stem)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's weighted document frequency by fold and label. Repeats within a document count once."""
    for batch in split_batches(batches):
        words = tokenize(batch["text"])
        vocab_size = len(words.vocabulary)
        doc_indices, codes = np.divmod(
            np.unique(words.owners() * vocab_size + words.codes, return_counts=True)[0],
            vocab_size,
        )
        group_ids = (
            2 * batch["fold"].to_numpy().astype(np.int64) + batch["label"].to_numpy()
        )
        counts = np.bincount(
            group_ids[doc_indices] * vocab_size + codes,
            batch["weight"].to_numpy()[doc_indices],
            2 * N_FOLDS * vocab_size,
        )
        columns = dict(
            zip(
                np.ravel(_COUNT_COLUMNS).tolist(),
                counts.astype(float).reshape(2 * N_FOLDS, vocab_size),
            )
        )
        yield pa.record_batch({"word": words.vocabulary, **columns})


def _class_counts(holdout_fold: int) -> list[Column]:
    return [
        sum(
            F.col(names[label])
            for fold, names in enumerate(_COUNT_COLUMNS)
            if fold != holdout_fold
        )
        for label in (0, 1)
    ]


def _log_likelihood_ratio_column(
    toxic_prior: float, holdout_fold: int = N_FOLDS
) -> Column:
    """Build `_log_likelihood_ratio` as a Spark expression, optionally holding out one fold."""
    clean, toxic = _class_counts(holdout_fold)
    terms = [
        F.when(count > 0, count * F.log(count / ((clean + toxic) * prior))).otherwise(
            0.0
        )
        for count, prior in ((clean, 1 - toxic_prior), (toxic, toxic_prior))
    ]
    return F.when(
        toxic / toxic_prior >= MIN_ODDS * clean / (1 - toxic_prior),
        F.round(sum(terms), 6),
    )


def _log_likelihood_ratio(counts: np.ndarray, class_priors: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio of (clean, toxic) `counts` against `class_priors`, or 0 below `MIN_ODDS`."""
    expected = counts.sum(axis=-1, keepdims=True) * class_priors
    ratio = np.divide(
        counts, expected, out=np.ones_like(counts), where=(counts > 0) & (expected > 0)
    )
    meets_min_odds = (
        counts[..., 1] * class_priors[0] >= MIN_ODDS * counts[..., 0] * class_priors[1]
    )
    return np.where(meets_min_odds, (counts * np.log(ratio)).sum(axis=-1), 0)


def _select_stems(
    candidates: list[str], counts: np.ndarray, class_priors: np.ndarray
) -> dict[str, np.ndarray]:
    """Select stems to maximize the total log-likelihood ratio, with a penalty of `MIN_EVIDENCE` per stem.

    Candidates are processed longest first. Each one replaces its selected descendants, is added with the residual
    counts, or is skipped. Returns the counts assigned to each selected stem.
    """
    trie_nodes = {*candidates, ""}
    subtree_stems = defaultdict(dict)
    subtree_gain = defaultdict(float)
    for stem, stem_counts in sorted(
        zip(candidates, counts), key=lambda candidate: -len(candidate[0])
    ):
        selected = subtree_stems.pop(stem, {})
        gain = subtree_gain[stem]
        residual = np.maximum(stem_counts - sum(selected.values()), 0)
        replace_gain, add_gain = (
            _log_likelihood_ratio(fold_counts.sum(axis=0), class_priors) - MIN_EVIDENCE
            for fold_counts in (stem_counts, residual)
        )
        if replace_gain > gain + max(add_gain, 0):
            selected, gain = {stem: stem_counts}, replace_gain
        elif add_gain > 0:
            selected = {**selected, stem: residual}
            gain = gain + add_gain
        parent = next(
            stem[:length]
            for length in reversed(range(len(stem.rstrip())))
            if stem[:length] in trie_nodes
        )
        subtree_stems[parent] |= selected
        subtree_gain[parent] += gain
    return subtree_stems[""]


def _with_log_odds(
    selected_stems: DataFrame, totals: np.ndarray
) -> tuple[StoredLexicon, int]:
    """Compute each stem's posterior log-odds with each fold held out, and on all folds.

    Returns the lexicon and its estimated size in bytes per task. A stem below `MIN_EVIDENCE` on the training folds is
    treated as an unmatched token for that split.
    """
    class_sizes = [
        totals[np.arange(N_FOLDS) != holdout_fold].sum(axis=0).tolist()
        for holdout_fold in range(N_FOLDS + 1)
    ]
    is_significant = {
        holdout_fold: (
            _log_likelihood_ratio_column(sizes[1] / sum(sizes), holdout_fold)
            >= MIN_EVIDENCE
            if all(sizes)
            else F.lit(False)
        )
        for holdout_fold, sizes in enumerate(class_sizes)
    }
    significant_counts = [
        F.array(
            *[
                F.sum(F.when(is_significant[fold], count))
                for count in _class_counts(fold)
            ]
        )
        for fold in is_significant
    ]
    stored, metrics = materialize_with_metrics(
        selected_stems,
        held=F.array(*significant_counts),
        n_characters=F.sum(F.length("stem")),
    )

    def smoothed_odds(counts: Sequence, sizes: list[float]) -> Column | float:
        clean, toxic = (
            count / (size or 1) + PRIOR_COUNT / (sum(sizes) or 1)
            for count, size in zip(counts, sizes)
        )
        return toxic / clean

    residuals = [
        [max(size - (count or 0), 0) for size, count in zip(*pair)]
        for pair in zip(class_sizes, metrics["held"])
    ]
    default_log_odds = [
        min(math.log(smoothed_odds(residual, sizes)), 0.0) if all(sizes) else 0.0
        for residual, sizes in zip(residuals, class_sizes)
    ]
    stem_log_odds = [
        F.log(smoothed_odds(_class_counts(fold), sizes))
        for fold, sizes in enumerate(class_sizes)
    ]
    log_odds = [
        F.when(is_significant[fold], stem_log_odds[fold]).otherwise(
            default_log_odds[fold]
        )
        for fold in is_significant
    ]
    entries = stored.select("stem", F.array(*log_odds).alias("log_odds"))
    return StoredLexicon(entries, default_log_odds), _BYTES_PER_CHARACTER * (
        metrics["n_characters"] or 0
    )


def _select_stems_distributed(
    candidates: DataFrame, class_priors: np.ndarray
) -> DataFrame:
    """Run `_select_stems` on Spark, grouped by shortest prefix. Only stems in the same group can replace each other."""
    count_cols = np.ravel(_COUNT_COLUMNS).tolist()

    def select_group_stems(group: pa.Table) -> pa.Table:
        group = group.sort_by("stem")
        counts = np.column_stack(
            [group[name].to_numpy() for name in count_cols]
        ).reshape(-1, N_FOLDS, 2)
        selected = _select_stems(group["stem"].to_pylist(), counts, class_priors)
        columns = np.array(list(selected.values())).reshape(-1, len(count_cols)).T
        return pa.table(
            {
                "stem": pa.array(list(selected), pa.string()),
                **dict(zip(count_cols, columns)),
            }
        )

    groups = candidates.withColumn(
        "root", F.left("stem", F.lit(STEM_LENGTHS[0]))
    ).groupBy("root")
    return groups.applyInArrow(
        select_group_stems,
        "stem string, " + ", ".join(f"{name} double" for name in count_cols),
    )


def learn_lexicon(
    examples: DataFrame, max_stems: int | None = None
) -> Lexicon | StoredLexicon:
    """Learn a lexicon from all `examples` (`text`, `label`, `fold`, `weight`), considering every significant stem.

    If more than `max_stems` are selected, warns and keeps those with the highest log-likelihood ratio. The lexicon
    is collected to the driver only if it is small enough.
    """
    count_cols = np.ravel(_COUNT_COLUMNS).tolist()
    sums = {name: F.round(F.sum(name), 6) for name in count_cols}
    agg_exprs = [value.alias(name) for name, value in sums.items()]
    partial_counts = examples.mapInArrow(
        _word_counts,
        "word string, " + ", ".join(f"{name} double" for name in count_cols),
    )
    words, metrics = materialize_with_metrics(
        partial_counts.groupBy("word").agg(*agg_exprs), **sums
    )
    totals = np.array(
        [[metrics[name] or 0.0 for name in fold_cols] for fold_cols in _COUNT_COLUMNS]
    )
    if not totals.sum(axis=0).all():
        return Lexicon.of([], [0.0] * (N_FOLDS + 1))

    class_priors = totals.sum(axis=0) / totals.sum()
    llr = _log_likelihood_ratio_column(float(class_priors[1]))
    stems = _explode_stems(words).groupBy("stem").agg(*agg_exprs)
    selected_stems = _select_stems_distributed(
        stems.filter(llr >= MIN_EVIDENCE), class_priors
    )
    if (
        max_stems is not None
        and (selected_stems := materialize(selected_stems)).count() > max_stems
    ):
        warnings.warn(
            f"More than max_stems={max_stems} stems were chosen; the rest are left out.",
            stacklevel=2,
        )
        selected_stems = selected_stems.orderBy(llr.desc(), "stem").limit(max_stems)

    stored, n_bytes = _with_log_odds(selected_stems, totals)
    if n_bytes > get_size_limit(examples.sparkSession, MAX_SYNOPSIS_BYTES):
        return stored
    return Lexicon.of(
        stored.entries.toArrow().sort_by("stem").to_pylist(), stored.others
    )
