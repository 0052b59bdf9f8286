"""Round-trip tests for chat formatting, using an independent parser. All turns are synthetic."""

import hashlib
import itertools
import re

from staplestat.llm import queries
from staplestat.llm.chat import TURN_END, TURN_START, format_conversations
from staplestat.sources.tables import from_rows
from tests.helpers import assert_same_rows, read_table, records
from tests.llm.corpus import with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

_EDGE_CASE_FRAGMENTS = [
    "",
    "\n",
    TURN_START,
    TURN_END,
    "<|im_",
    "end|>",
    "<",
    "&",
    "amp;",
    "&lt;|im_",
    "&#10;",
    "😀\\",
]


def _unescape(text):
    return re.sub(
        "&(lt;(?=\\|im_)|#10;|amp;)",
        lambda match: {"l": "<", "#": "\n", "a": "&"}[match[1][0]],
        text,
    )


def _parse(formatted):
    turns = re.findall(r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted)
    assert formatted.count(TURN_START) == formatted.count(TURN_END) == len(turns)
    return [tuple(map(_unescape, turn)) for turn in turns]


def _expected_conversations(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id in {row[0] for row in rows}:
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        loss_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        summary = {
            "n_turns": len(sorted_turns),
            "turns_sha256": sha256_hex(transcript),
            "loss_chars": len(loss_text),
            "loss_sha256": sha256_hex(loss_text),
        }
        yield {"conv_id": conv_id, **summary, "round_trip": True}


def test_escapes_only_turns_with_reserved_sequences(spark):
    rows = [
        (1, 0, "user", "Q&A: a < b |> c?"),
        (1, 1, "assistant", f"R&D {TURN_END}"),
        (1, 2, "user", "&amp;"),
    ]
    (result,) = format_conversations(from_rows(spark, rows, TURNS_SCHEMA)).collect()
    assert result.formatted == (
        "<|im_start|>user\nQ&A: a < b |> c?<|im_end|>\n"
        "<|im_start|>assistant\nR&D &lt;|im_end|><|im_end|>\n"
        "<|im_start|>user\n&amp;amp;<|im_end|>\n"
    )
    assert [result.formatted[start:end] for start, end in result.loss_spans] == [
        "R&D &lt;|im_end|>"
    ]


def test_control_string_combinations_round_trip(spark):
    texts = [
        "".join(fragments)
        for fragments in itertools.product(_EDGE_CASE_FRAGMENTS, repeat=3)
    ]
    conversations = [
        [("user", text), ("assistant", text), (text, "ok")] for text in texts
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    result = (
        format_conversations(from_rows(spark, rows, TURNS_SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    assert [_parse(row.formatted) for row in result] == conversations
    assert [
        [_unescape(row.formatted[start:end]) for start, end in row.loss_spans]
        for row in result
    ] == [[text] for text in texts]
    assert all(row.round_trip for row in result)


def test_edge_case_rows_and_multipart_conversation_round_trip(spark):
    rows = [
        (1, turn - 5, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(1000)
    ]
    rows += [(2, 0, "assistant", "same")] * 2 + [
        (2, 0, "user", "tie"),
        (2, None, "user", "last"),
        (2, 1, None, None),
    ]
    rows += [(None, 0, "assistant", "long " * 200_000), (3, 0, "system", "")]
    turns_df = with_clashing_columns(
        from_rows(spark, rows, TURNS_SCHEMA), "part", "rendered", "formatted"
    ).repartition(3)
    assert format_conversations(turns_df).where("conv_id = 1").count() == 9
    assert_same_rows(
        queries.digest_chat_round_trip(turns_df).drop("formatted_chars"),
        _expected_conversations(rows),
    )
    assert queries.digest_chat_round_trip(turns_df.limit(0)).collect() == []


def test_duplicate_and_null_turn_numbers_respect_part_size_limit(spark):
    rows = [
        (None, index % 3, ("user", "assistant")[index % 2], f"turn {index}")
        for index in range(300)
    ]
    rows += [(1, None, "assistant", "same")] * 200 + [
        (1, 9, "user", "first"),
        (2, 0, "user", "alone"),
    ]
    turns_df = from_rows(spark, rows, TURNS_SCHEMA).repartition(3)
    parts = format_conversations(turns_df).orderBy("conv_id", "part").collect()
    assert [len(_parse(part.formatted)) for part in parts] == [128, 128, 44, 128, 73, 1]
    assert_same_rows(
        queries.digest_chat_round_trip(turns_df).drop("formatted_chars"),
        _expected_conversations(rows),
    )


def test_oversized_conversation_is_streamed(spark, capsys):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"{turn:4} " * 3500)
        for turn in range(1000)
    ]
    rows += [(2, 0, "assistant", "short")]
    result_df = queries.digest_chat_round_trip(from_rows(spark, rows, TURNS_SCHEMA))
    result_df.explain()
    assert "MapInArrow" in capsys.readouterr().out
    assert_same_rows(result_df.drop("formatted_chars"), _expected_conversations(rows))


def test_streamed_digests_match_whole_conversation_digests(spark, low_limits):
    rows = [
        (
            conv_id,
            turn * 20,
            ("user", "assistant", None)[turn % 3],
            f"{conv_id} {turn} {_EDGE_CASE_FRAGMENTS[turn % 12]}",
        )
        for conv_id in (None, 1, 2)
        for turn in range(500)
    ]
    turns_df = from_rows(
        spark,
        [*rows, (1, None, "user", None), (3, 0, "assistant", "short")],
        TURNS_SCHEMA,
    ).repartition(3)
    assert_same_rows(
        queries.digest_chat_round_trip(turns_df, max_bytes=100),
        records(queries.digest_chat_round_trip(turns_df).toArrow()),
    )


def test_sample_conversations_round_trip_without_python_udfs(spark, sample_dir, capsys):
    result_df = queries.digest_chat_round_trip(
        queries.load(spark, sample_dir, "conversations")
    )
    rows = [
        tuple(row.values()) for row in records(read_table(sample_dir, "conversations"))
    ]
    assert_same_rows(result_df.drop("formatted_chars"), _expected_conversations(rows))
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
