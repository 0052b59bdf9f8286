"""Tests for segment search against brute force and toxicity scoring on held-out documents. Insults are synthetic."""

import itertools
import math
import random
import re
import string
import warnings
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staplestat.llm import queries
from staplestat.llm.lexicon import N_FOLDS, StoredLexicon, learn_lexicon
from staplestat.llm.segments import GumbelLaw, maximal_segments
from staplestat.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from staplestat.session import MAX_SYNOPSIS_BYTES
from staplestat.sources.tables import from_rows
from tests import helpers
from tests.helpers import NO_BROADCASTS, metered, read_table, records
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def _make_toxic_text(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for position in rng.sample(range(n_words), 4):
        words[position] = rng.choice(["grumpf", "snarx"]) + "".join(
            rng.choices("aeiouy", k=3)
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a toxicity model where a third of the training rows are duplicates of one toxic document."""
    texts = [prose(seed, 80) for seed in range(340)] + [
        _make_toxic_text(seed, 80) for seed in range(400, 460)
    ]
    texts += [_make_toxic_text(999, 80)] * 200
    labels = [(doc_id, int(doc_id >= 340)) for doc_id in range(len(texts))] + [
        (None, 1),
        (0, None),
        (5000, 1),
    ]
    return fit_toxicity(
        documents(spark, texts), from_rows(spark, labels, LABELS_SCHEMA)
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-4, 4), max_size=18))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(scores) == brute_force.maximal_segments(scores)


def test_gumbel_fit_recovers_parameters_from_censored_maxima():
    rng = np.random.default_rng(1)
    lengths = rng.integers(50, 2000, 20_000).astype(float)
    maxima = np.maximum(
        0, (np.log(0.002 * lengths) + rng.gumbel(size=len(lengths))) / 0.6
    )
    distribution = GumbelLaw.fit(maxima, np.ones(len(maxima)), lengths)
    assert (distribution.rate, distribution.decay) == pytest.approx(
        (0.002, 0.6), rel=0.05
    )


def test_learned_stems_are_not_biased_by_duplicates(model):
    assert sorted(model.lexicon.stems.to_pylist()) == ["grumpf", "snarx"]


def test_learns_every_insult_in_large_vocabulary(spark):
    """Each insult has ten discriminative prefixes, giving 58,320 candidates. The last 532 insults are rarer."""
    insults = [
        "".join(root) + "grumpfsnarx"
        for root in itertools.product(string.ascii_lowercase[:18], repeat=3)
    ]
    texts = [
        " ".join(random.Random(seed).sample(insults[:n], n))
        for seed, n in enumerate([5832] * 16 + [5300] * 4)
    ]
    texts += [
        " ".join(map(str, random.Random(seed).sample(range(8000), 8000)))
        for seed in range(20)
    ]
    labels = from_rows(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(40)], LABELS_SCHEMA
    )
    lexicon = fit_toxicity(documents(spark, texts), labels).lexicon
    assert (
        lexicon.log_odds[N_FOLDS, lexicon.columns(pa.array(insults))] > 0
    ).sum() == len(insults)


def test_max_stems_counts_only_selected_stems_and_warns_when_exceeded(spark):
    rows = [
        ("grumpfish", 1, 0, 90.0),
        ("snarxing", 1, 1, 40.0),
        ("zx", 1, 2, 20.0),
        ("plain", 0, 0, 900.0),
    ]
    examples = from_rows(spark, rows, "text string, label int, fold int, weight double")
    with warnings.catch_warnings():
        warnings.filterwarnings("error", ".*max_stems")
        assert learn_lexicon(examples, 3).stems.to_pylist() == [
            "grumpfish ",
            "snarxing ",
            "zx ",
        ]
    with pytest.warns(UserWarning, match="max_stems=2"):
        assert learn_lexicon(examples, 2).stems.to_pylist() == [
            "grumpfish ",
            "snarxing ",
        ]


def test_finds_every_toxic_passage_in_long_document(spark, model):
    insult = "Grumpfish, SNARXING grumpfs!"
    texts = [
        f"{prose(1, 9000)} {insult} {prose(2, 9000)} {insult}",
        prose(3, 18_000),
        prose(999, 80),
        _make_toxic_text(7, 30),
    ]
    scored = score_toxicity(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [row.predicted for row in scored] == [1, 0, 0, 1]
    assert [passage[:2] for passage in scored[0].passages] == [
        (9000, 9003),
        (18_003, 18_006),
    ]
    assert sorted(
        row.doc_id for row in drop_toxic(documents(spark, texts), model).collect()
    ) == [1, 2]


def _reference_scores(texts, labels, model):
    """Yield scores from the two injected stems' counts, brute-force segments and the model's Gumbel and logistic fits."""
    doc_words = [re.findall("[a-z0-9]+", text.lower()) for text in texts]
    stems = {
        word: re.match("grumpf|snarx|", word)[0]
        for words in doc_words
        for word in words
    }
    counts = [
        Counter(
            stems[word] for i, y in labels if y == label for word in set(doc_words[i])
        )
        for label in (0, 1)
    ]
    n_clean, n_toxic = (stem_counts.total() for stem_counts in counts)
    prior = 2 / (n_clean + n_toxic)
    odds = {
        stem: (n / n_toxic + prior) / (counts[0][stem] / n_clean + prior)
        for stem, n in counts[1].items()
    }
    for words in doc_words:
        segments = brute_force.maximal_segments(
            [math.log(odds[stems[word]]) for word in words]
        )
        e_values = [
            model.law.rate * len(words) * math.exp(-model.law.decay * score)
            for *_, score in segments
        ]
        surprisal = sum(
            -math.log(p)
            for p in (-math.expm1(-e_value) for e_value in e_values)
            if p <= 0.05
        )
        yield 1 / (1 + math.exp(-model.intercept - model.slope * math.log1p(surprisal)))


@pytest.mark.parametrize(
    "limit", [1 << 20, 1000], ids=["broadcast lexicon", "joined lexicon"]
)
def test_scores_match_reference_implementation(spark, limit):
    """Each generated text ends in a unique number so that none are treated as duplicates."""
    texts = [
        f"{(prose if seed % 4 else _make_toxic_text)(seed, 14)} {seed}"
        for seed in range(260)
    ] + ["", "Snarxing on"]
    docs = documents(spark, texts)
    labels = [(seed, int(seed % 4 == 0)) for seed in range(240)]
    with helpers.settings(spark, {MAX_SYNOPSIS_BYTES: limit}):
        model = fit_toxicity(docs, from_rows(spark, labels, LABELS_SCHEMA))
        scores = [
            row.score for row in score_toxicity(docs, model).orderBy("doc_id").collect()
        ]
    assert isinstance(model.lexicon, StoredLexicon) == (limit == 1000)
    assert scores == pytest.approx(
        list(_reference_scores(texts, labels, model)), rel=1e-6
    )
    assert [score >= 0.5 for score in scores[240:260]] == [
        seed % 4 == 0 for seed in range(240, 260)
    ]


def test_fit_without_broadcasts_shuffles_only_labelled_texts_once(spark, sample_dir):
    docs = queries.load(spark, sample_dir, "documents")
    labels = queries.training_labels(spark, sample_dir)

    def fit_and_measure(conf):
        with helpers.settings(spark, conf), metered(spark) as metrics:
            model = fit_toxicity(docs, labels)
        return (model.law, model.intercept, model.slope), metrics["bytes_shuffled"]

    (params, n_bytes), (params_no_broadcast, n_bytes_no_broadcast) = fit_and_measure(
        {}
    ), fit_and_measure(NO_BROADCASTS)
    assert params_no_broadcast == params
    assert n_bytes_no_broadcast - n_bytes < sum(
        len(row.text) for row in docs.join(labels, "doc_id").collect()
    )


def test_handles_edge_case_rows(odd_docs, no_docs, model):
    docs = with_clashing_columns(odd_docs, "score", "_scan")
    scored = score_toxicity(docs, model).toArrow()
    assert_columns_preserved(scored, "_scan")
    assert all(
        0 < row["score"] < 0.5 and row["passages"] == [] for row in records(scored)
    )
    assert_columns_preserved(drop_toxic(docs, model), "score", "_scan")
    assert score_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1), (2, 0), (3, 0), (4, 0), (5, 0), (6, 0), (-7, 1)]],
    ids=["none", "few"],
)
def test_flags_no_documents_with_insufficient_labels(spark, odd_docs, labels):
    docs = with_clashing_columns(odd_docs, "label", "toxic", "weight")
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, from_rows(spark, labels, LABELS_SCHEMA))
        ).count()
        == docs.count()
    )


def test_query_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).toArrow().to_pandas()
    held_out = scored.merge(read_table(data_dir, "labels").to_pandas()).query(
        "held_out"
    )
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives / held_out.toxic.sum() > 0.9
        and true_positives / held_out.predicted.sum() > 0.9
    )
