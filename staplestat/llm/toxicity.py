"""Toxicity scoring using maximal-scoring segments, so one abusive paragraph is not averaged out in a long document.

Each token is scored with the log-odds of its stem, and a single scan finds all maximal-scoring segments. A Gumbel
distribution fitted to clean documents converts a segment's score and its document's length into a p-value.
Significant segments are reported as toxic passages, and logistic regression maps their total surprisal to a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplestat.llm.lexicon import (
    N_FOLDS,
    Lexicon,
    StoredLexicon,
    learn_lexicon,
    tokenize,
)
from staplestat.llm.rows import join_annotations, unused_column_name
from staplestat.llm.segments import GumbelLaw, maximal_segments
from staplestat.llm.words import iter_text_slices, ngram_hashes, split_words
from staplestat.operators.bloom import attach_sparse
from staplestat.operators.joins import materialize_lookup
from staplestat.sources.scratch import materialize_compact, temporary_table

SIGNIFICANCE = 0.05

_SHINGLE_WORDS = 5
_SEGMENTS = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()})
)
_SCAN_DDL = "n_tokens long, segments array<struct<start int, end int, score double>>"


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon | StoredLexicon
    law: GumbelLaw
    intercept: float
    slope: float


def _scan_batch(
    lexicon: Lexicon, texts: pa.Array, folds: Sequence[int]
) -> pa.StructArray:
    words = tokenize(texts)
    stem_indices = lexicon.columns(words.vocabulary)[words.codes]
    matched_positions = np.flatnonzero(stem_indices < len(lexicon.stems))
    segments = []
    for fold, doc_start, positions in zip(
        folds,
        words.bounds,
        np.split(
            matched_positions, np.searchsorted(matched_positions, words.bounds[1:-1])
        ),
    ):
        # Out-of-vocabulary tokens all have the same score, so each gap between matches is collapsed into one element.
        scores = np.empty(2 * len(positions))
        scores[0::2] = lexicon.log_odds[fold, stem_indices[positions]]
        scores[1:-1:2] = lexicon.log_odds[fold, -1] * (
            positions[1:] - positions[:-1] - 1
        )
        offsets = (positions - doc_start).tolist()
        segments.append(
            [
                (offsets[start // 2], offsets[end // 2] + 1, score)
                for start, end, score in maximal_segments(scores[:-1].tolist())
            ]
        )
    return pa.StructArray.from_arrays(
        [words.counts(), pa.array(segments, _SEGMENTS)], ["n_tokens", "segments"]
    )


def _with_scan(
    docs: DataFrame, output_col: str, lexicon: Lexicon | StoredLexicon, fold: Column
) -> DataFrame:
    """Add `output_col` with the token count and maximal segments of `text`, using log-odds with `fold` held out."""
    if isinstance(lexicon, StoredLexicon):
        return _with_scan_by_join(docs, output_col, lexicon, fold)
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(vars(lexicon))

    @F.arrow_udf(_SCAN_DDL)
    def scan_udf(texts: pa.Array, folds: pa.Array) -> pa.Array:
        local_lexicon = Lexicon(**lexicon_broadcast.value)
        return pa.concat_arrays(
            [
                _scan_batch(local_lexicon, texts[rows], folds[rows].to_numpy())
                for rows in iter_text_slices(texts)
            ]
        )

    return docs.withColumn(output_col, scan_udf("text", fold))


def _with_scan_by_join(
    docs: DataFrame, output_col: str, lexicon: StoredLexicon, fold: Column
) -> DataFrame:
    """Join each text to the lexicon entries for its stems, and scan it using only those entries."""
    oov_log_odds = lexicon.others

    @F.arrow_udf(_SCAN_DDL)
    def scan_udf(texts: pa.Array, folds: pa.Array, entries: pa.Array) -> pa.Array:
        lexicons = enumerate(
            Lexicon.of(doc_entries.as_py() or [], oov_log_odds)
            for doc_entries in entries
        )
        return pa.concat_arrays(
            [
                _scan_batch(doc_lexicon, texts.slice(i, 1), [folds[i].as_py()])
                for i, doc_lexicon in lexicons
            ]
        )

    stems = materialize_lookup(
        lexicon.entries_by_text(docs).withColumnRenamed("entries", output_col)
    )
    return join_annotations(docs, stems, {"text_hash": F.xxhash64("text")}).withColumn(
        output_col, scan_udf("text", fold, output_col)
    )


def _significant_passages(scan: Column, gumbel: GumbelLaw) -> Column:
    """Return the significant segments of a scan, each with its surprisal (negative log p-value) in `surprise`."""

    def with_surprisal(segment: Column) -> Column:
        log_expected = F.log(gumbel.rate * scan.n_tokens) - gumbel.decay * segment.score
        log_p = F.when(log_expected < -30, log_expected).otherwise(
            F.log(-F.expm1(-F.exp(log_expected)))
        )
        return segment.withField("surprise", -log_p)

    return F.filter(
        F.transform(scan.segments, with_surprisal),
        lambda segment: segment.surprise >= float(-np.log(SIGNIFICANCE)),
    )


def _evidence_score(passages: Column) -> Column:
    return F.log1p(
        F.aggregate(
            passages, F.lit(0.0), lambda total, passage: total + passage.surprise
        )
    )


def _compute_minhashes(texts: pa.Array) -> np.ndarray:
    """Return each text's minimum shingle hash. Exact duplicates always share it, and near-duplicates usually do."""
    words = split_words(texts)
    doc_indices = words.owners()
    # Pad with zeros between texts so that shingles do not cross document boundaries.
    positions = np.arange(len(doc_indices)) + _SHINGLE_WORDS * doc_indices
    padded = np.zeros(len(doc_indices) + _SHINGLE_WORDS * len(texts), np.uint64)
    padded[positions] = words.hashes()
    minhashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        minhashes,
        doc_indices,
        ngram_hashes(padded, positions, _SHINGLE_WORDS).view(np.int64),
    )
    return minhashes


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `text`, `label` and `family` (MinHash) for labelled documents. Unlabelled text is not shuffled."""

    @F.arrow_udf("long")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [_compute_minhashes(texts[rows]) for rows in iter_text_slices(texts)]
            )
        )

    label = F.max(F.col("toxic").cast("boolean").cast("int")).alias("label")
    doc_labels = (
        labels.groupBy("doc_id").agg(label, F.count("*").alias("n_labels")).dropna()
    )
    joined = attach_sparse(
        docs.select("doc_id", "text"), doc_labels, ["doc_id"], "n_labels", "text"
    )
    return joined.filter(F.isnotnull("label")).select(
        "doc_id", "text", "label", minhash_udf("text").alias("family")
    )


def _build_training_examples(labelled: DataFrame) -> DataFrame:
    """Return `text`, `label`, `fold` and `weight`. Each duplicate group shares a fold and a total weight of 1 per label."""
    group_sizes = labelled.groupBy("family", "label").count().filter("count > 1")
    fold = F.pmod("family", F.lit(N_FOLDS)).cast("int")
    weight = 1 / F.coalesce("count", F.lit(1))
    with_sizes = attach_sparse(
        labelled, group_sizes, ["family", "label"], "count", "doc_id"
    )
    return with_sizes.select(
        "text", "label", fold.alias("fold"), weight.alias("weight")
    )


def _fit_logistic(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method, regularized by a weak prior that evidence increases toxicity."""
    prior, precision = np.array([-3.0, 1.5]), 0.2
    design = np.column_stack([np.ones(len(values)), values])
    coefficients = prior
    for _ in range(200):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (weights * (labels - probabilities)) - precision * (
            coefficients - prior
        )
        hessian = (
            design.T * weights * probabilities * (1 - probabilities)
        ) @ design + precision * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / max(1.0, 2 * np.abs(step).max())
    return round(float(coefficients[0]), 6), round(max(0.0, float(coefficients[1])), 6)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_stems: int | None = None
) -> ToxicityModel:
    """Fit a toxicity model on every document that has a row in `labels` (`doc_id`, `toxic`).

    Both calibration steps use out-of-fold scores. Null ids and labels are ignored, and an id with conflicting labels
    is treated as toxic. The model finds no passages unless both classes are present in the labels.

    The model keeps all selected stems unless `max_stems` is set, and warns if that limit drops any.
    """
    with temporary_table(_join_labels(docs, labels)) as labelled:
        examples = _build_training_examples(labelled)
        lexicon = learn_lexicon(examples, max_stems)
        scans = materialize_compact(
            _with_scan(examples, "scan", lexicon, F.col("fold")).drop("text", "fold")
        )

    # Only log-scale histograms, with at most a few thousand bins, are collected to the driver.
    max_score = F.expm1(
        F.round(F.log1p(F.coalesce(F.array_max("scan.segments.score"), F.lit(0.0))), 2)
    )
    clean_by_score = scans.filter("label = 0").groupBy(max_score.alias("best"))
    bins = (
        clean_by_score.agg(
            F.sum("weight"), F.sum(F.col("weight") * F.col("scan.n_tokens"))
        )
        .toArrow()
        .sort_by("best")
    )
    gumbel = GumbelLaw.fit(*(column.to_numpy().round(6) for column in bins.columns))

    evidence = F.round(_evidence_score(_significant_passages(F.col("scan"), gumbel)), 2)
    bins = (
        scans.groupBy(evidence.alias("evidence"), "label")
        .agg(F.sum("weight"))
        .toArrow()
    )
    return ToxicityModel(
        lexicon, gumbel, *_fit_logistic(*(column.to_numpy() for column in bins.columns))
    )


def _toxicity_probability(passages: Column, model: ToxicityModel) -> Column:
    return 1 / (1 + F.exp(-model.intercept - model.slope * _evidence_score(passages)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `passages` (zero-based, half-open token ranges with `score` and `surprise`), `score` and `predicted`.

    `score` is the probability that the document is toxic, and `predicted` is 1 when it is at least 0.5. Both depend
    only on the full text, so duplicate rows get identical results. Null or empty text has no passages and gets the
    lowest score. Empty input returns no rows.
    """
    scan_col = unused_column_name(docs, "_scan")
    scanned = _with_scan(docs, scan_col, model.lexicon, F.lit(N_FOLDS))
    with_passages = scanned.withColumn(
        "passages", _significant_passages(F.col(scan_col), model.law)
    ).drop(scan_col)
    scored = with_passages.withColumn(
        "score", _toxicity_probability(F.col("passages"), model)
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that `score_toxicity` predicts to be non-toxic. Columns are unchanged."""
    scan_col = unused_column_name(docs, "_scan")
    scanned = _with_scan(docs, scan_col, model.lexicon, F.lit(N_FOLDS))
    return scanned.filter(
        _toxicity_probability(_significant_passages(F.col(scan_col), model.law), model)
        < 0.5
    ).drop(scan_col)
