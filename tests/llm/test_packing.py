"""Tests on synthetic text for tokenization against the raw tokenizer, and packing against limits and a greedy reference."""

import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staplestat.llm import queries, tokenization
from staplestat.llm.packing import SequenceLimits, Piece, pack_examples, place
from staplestat.llm.tokenization import (
    ID_TYPE,
    Encoder,
    tokenize,
    resolve_tokenizer_path,
)
from staplestat.sources.tables import from_rows
from tests.helpers import read_table, records
from tests.llm.corpus import documents, edge_case_rows, prose, with_clashing_columns

_FRAGMENTS = [
    *" \n\t\r.,'a7é😀\x00\x1c",
    *map(chr, [0x85, 0xA0, 0x1680, 0x2003, 0x2028, 0x3000]),
    *["  ", "\n\n", "word", " The", "'s", "'l", "...", "क", "<|endoftext|>"],
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(resolve_tokenizer_path()).read_text("utf-8"), by_words=True)


def _unpack_token_ids(packed):
    return np.frombuffer(packed, ID_TYPE).tolist()


def _expected_ids(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def _make_example(doc_id, n_prompt, n_answer):
    length = n_prompt + n_answer
    return Piece(
        doc_id,
        0,
        length,
        np.arange(length, dtype=ID_TYPE).tobytes(),
        b"\0" * n_prompt + b"\1" * n_answer,
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join),
        max_size=6,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    actual = encoder.encode(pa.array(["left out", *texts], pa.string())[1:])
    assert [*map(_unpack_token_ids, actual.to_pylist())] == [
        _expected_ids(encoder, text) for text in texts
    ]


def test_cache_is_cleared_when_full(encoder, monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHE_BYTES", 1000)
    for text in (prose(i, 100) for i in range(5)):
        assert _unpack_token_ids(
            encoder.encode(pa.array([text]))[0].as_py()
        ) == _expected_ids(encoder, text)
        assert len(encoder.known) <= 101


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Lower  CASE, and\nword ends."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert _unpack_token_ids(
        tokenize(documents(spark, [text], 1), 49407, path).first().ids
    ) == [*expected, 49407]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40),
    st.builds(
        SequenceLimits, st.integers(1, 24), st.integers(1, 5), st.integers(1, 24)
    ),
    st.none() | st.integers(0, 5),
    st.integers(1, 20),
)
def test_every_token_is_packed_once_within_limits(
    shapes, limits, max_padding, pool_size
):
    examples = [_make_example(doc_id, *shape) for doc_id, shape in enumerate(shapes)]
    pieces_by_doc = defaultdict(list)
    for sequence in place(examples, limits, max_padding, pool_size):
        assert (
            sequence
            and (np.sum([piece.demand() for piece in sequence], axis=0) <= limits).all()
        )
        for piece in sequence:
            pieces_by_doc[piece.doc_id].append(piece)
    for example in examples:
        pieces = sorted(pieces_by_doc[example.doc_id])
        assert (
            b"".join(piece.ids for piece in pieces),
            b"".join(piece.mask for piece in pieces),
        ) == example[3:]
        assert all(_unpack_token_ids(piece.ids)[0] == piece.start for piece in pieces)
        assert (
            len(pieces) <= 1
            or max_padding is not None
            or (np.array(example.demand()) > limits).any()
        )


def test_greedy_packing_selects_feasible_piece_with_largest_dot_product():
    rng = random.Random(5)
    limits = SequenceLimits(200, 5, 90)
    pending = [
        _make_example(doc_id, rng.randrange(100), rng.randrange(1, 60))
        for doc_id in range(80)
    ]
    weights = [
        Fraction(sum(demands), limit**3)
        for demands, limit in zip(zip(*map(Piece.demand, pending)), limits)
    ]
    for sequence in place(list(pending), limits):
        capacity = list(limits)
        for selected in [*sequence, None]:
            feasible = [
                piece
                for piece in pending
                if all(size <= free for size, free in zip(piece.demand(), capacity))
            ]
            scores = {
                piece: sum(
                    w * d * c for w, d, c in zip(weights, piece.demand(), capacity)
                )
                for piece in feasible
            }
            assert scores.get(selected) == max(scores.values(), default=None)
            if selected:
                pending.remove(selected)
                capacity = [
                    free - size for size, free in zip(selected.demand(), capacity)
                ]


def test_long_prompts_are_paired_with_long_answers():
    """Packing by length alone would require a separate sequence for each long answer."""
    shapes = [(45, 5)] * 20 + [(5, 45)] * 20
    sequences = list(
        place(
            [_make_example(i, *shape) for i, shape in enumerate(shapes)],
            SequenceLimits(100, 4, 50),
        )
    )
    assert len(sequences) == 20


def _unpack_sequences(sequences, limits):
    """Count (doc_id, position, token ID, loss mask) tuples, asserting contiguous segments and correct padding."""
    token_counts = Counter()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        tokens = list(zip(_unpack_token_ids(row.input_ids), row.loss_mask, strict=True))
        end = 0
        for segment in row.segments:
            assert segment.offset == end
            end += segment.length
            segment_tokens = enumerate(tokens[segment.offset : end], segment.start)
            token_counts.update(
                (segment.doc_id, position, *token) for position, token in segment_tokens
            )
        assert tokens[end:] == [(9, 0)] * (limits.tokens - end)
        assert (
            len(row.segments) <= limits.segments
            and sum(row.loss_mask) <= limits.loss_tokens
        )
    return token_counts


def test_instruction_examples_are_packed_unsplit_with_prompts_masked(spark, encoder):
    rows = [(f"id {n}", prose(n, n % 17) or None, prose(-n, n % 7)) for n in range(120)]
    limits = SequenceLimits(128, 4, 40)
    expected = Counter()
    examples = tokenize(
        from_rows(spark, rows, "doc_id string, ask string, text string").coalesce(2),
        7,
        prompt="ask",
    )
    sequences = pack_examples(examples, limits, pad_id=9).collect()
    for doc_id, prompt, answer in rows:
        tokens = [(n, 0) for n in _expected_ids(encoder, prompt)] + [
            (n, 1) for n in [*_expected_ids(encoder, answer), 7]
        ]
        expected.update(
            (doc_id, position, *token) for position, token in enumerate(tokens)
        )
    assert _unpack_sequences(sequences, limits) == expected
    assert sum(len(row.segments) for row in sequences) == len(rows)


def test_edge_case_rows(odd_docs, no_docs, encoder):
    examples = tokenize(
        with_clashing_columns(odd_docs, "ids", "loss_mask", "prompt"), 0
    )
    sequences = pack_examples(
        with_clashing_columns(examples, "partition", "segments"), pad_id=9
    ).collect()
    expected = Counter(
        (doc_id, position, token_id, 1)
        for doc_id, text, *_ in edge_case_rows()
        for position, token_id in enumerate([*_expected_ids(encoder, text), 0])
    )
    assert _unpack_sequences(sequences, SequenceLimits()) == expected
    assert pack_examples(tokenize(no_docs, 0)).collect() == []


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n % 9 or None, bytes(4 * (n % 13)) or None, None) for n in range(60)]
    forward, backward = (
        pack_examples(
            from_rows(
                spark, data, "doc_id long, ids binary, loss_mask binary"
            ).coalesce(1),
            SequenceLimits(16),
            1,
        )
        for data in (rows, rows[::-1])
    )
    assert forward.collect() == backward.collect() != []


def test_query_packs_every_token_with_little_padding_and_no_shuffle(
    spark, sample_dir, encoder
):
    result = queries.packed_pieces(spark, sample_dir)
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    pieces = result.collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    docs = records(read_table(sample_dir, "documents"))
    ids = {
        row["doc_id"]: np.array([*_expected_ids(encoder, row["text"]), 0], ID_TYPE)
        for row in docs
    }
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert max(
        sequence_lengths.values()
    ) <= 1024 and sequence_lengths.total() > 0.995 * 1024 * len(sequence_lengths)
