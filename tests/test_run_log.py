"""Tests for reading the run log from JSON Lines files."""

from datetime import UTC, datetime

from staplestat.sources import run_log, tables
from tests.awkward_tables import event
from tests.helpers import records, settings


def test_preserves_line_order_across_files_and_splits(spark, tmp_path, either_plan):
    lines = [event("COMPLETE", f"job {i}") if i % 7 else "" for i in range(300)]
    for filename, file_lines in {
        "b.jsonl": lines[100:],
        "a.jsonl": lines[:100],
    }.items():
        (tmp_path / filename).write_text("\n".join(file_lines) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        numbered_lines = run_log.read_lines(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, numbered_lines)) == list(enumerate(lines, 1))


def test_event_times_are_independent_of_session_time_zone(spark):
    valid_times = [
        "2024-01-01T05:30:00.000001+05:30",
        "2024-01-01T00:00:00.000001Z",
        "2024-01-01T00:00:00.000001",
    ]
    invalid_times = ["2024", "2024-02-31T00:00:00Z", "now"]
    lines = enumerate(
        event("START", "job", time=time) for time in valid_times + invalid_times
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        parsed = records(
            run_log.parse_lines(
                tables.from_rows(spark, lines, tables.LOG_LINES)
            ).orderBy("line_no")
        )
    assert [row["event_time"] for row in parsed] == [
        datetime(2024, 1, 1, microsecond=1, tzinfo=UTC)
    ] * 3 + [None] * 3


def test_event_requires_single_complete_json_object(spark):
    valid_line = event("START", "job")
    invalid_lines = [
        f"{valid_line}]",
        f"{valid_line}] junk",
        f"{valid_line},",
        f"{valid_line},{valid_line}",
        f"{valid_line},{valid_line}]",
        f"[{valid_line}]",
        valid_line[:-1],
        "null",
    ]
    lines_df = tables.from_rows(
        spark, enumerate([f" {valid_line} ", *invalid_lines]), tables.LOG_LINES
    )
    parsed = run_log.parse_lines(lines_df).orderBy("line_no").collect()
    assert [row.is_event for row in parsed] == [True] + [False] * len(invalid_lines)
