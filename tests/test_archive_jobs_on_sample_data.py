"""Check strict ingest, archive lineage and delivery revisions on sample data against a pure-Python reference."""

import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from staplestat.plans import ingest
from tests.helpers import assert_same_rows, read_table, records

_COLUMN_PATTERNS = {
    "date": "[0-9]{2}-[0-9]{2}-[0-9]{4}",
    "price": "[0-9]+([.][0-9]+)?",
    "market": "Retail|Wholesale",
}


@pytest.fixture(scope="module")
def delivery(spark, sample_dir):
    """Return the ingest manifest and all scanned records in load order."""
    scanned_df = ingest.scan_zip_csv(spark, sample_dir).orderBy(
        "source_dataset_id", "source_row"
    )
    return records(ingest.job_ingest(spark, sample_dir)), records(scanned_df)


def _find_rule_violations(row):
    null_violations = [
        (name, "not_null")
        for name in ("date", "state", "market", "commodity", "unit")
        if row[name] is None
    ]
    malformed_columns = [
        name
        for name, pattern in _COLUMN_PATTERNS.items()
        if row[name] is not None and not re.fullmatch(pattern, row[name])
    ]
    return null_violations + [
        (name, "allowed" if name == "market" else "pattern")
        for name in malformed_columns
    ]


def _deduplicate_valid_rows(rows):
    """Return the first valid row for each (state, commodity, date, market) key."""
    first_row_by_key = {}
    for row in rows:
        try:
            if not _find_rule_violations(row):
                day = date(*map(int, reversed(row["date"].split("-"))))
                first_row_by_key.setdefault(
                    (row["state"], row["commodity"], day, row["market"]), row
                )
        except ValueError:
            continue
    return first_row_by_key


def _build_expected_panel(rows):
    panel = defaultdict(lambda: {"retail": None, "wholesale": None})
    for (*panel_key, market), row in _deduplicate_valid_rows(rows).items():
        if row["price"] is not None:
            panel[tuple(panel_key)][market.lower()] = float(row["price"]) / (
                100 if market == "Wholesale" else 1
            )
    return dict(panel)


def test_strict_run_reports_all_failures(spark, sample_dir, delivery):
    manifest, rows = delivery
    expected = [
        ("ingest", entry["dataset_id"], None, None, entry["status"], None)
        for entry in manifest
        if entry["status"] != "ok"
    ]
    for row in rows:
        expected += [
            ("ingest", row["source_dataset_id"], row["source_row"], *rule, row[rule[0]])
            for rule in _find_rule_violations(row)
        ]
    assert Counter(
        map(tuple, ingest.job_strict_run(spark, sample_dir).collect())
    ) == Counter(expected)


def test_archive_lineage_counts_source_records_per_target(spark, sample_dir, delivery):
    manifest, rows = delivery
    counts = Counter(
        (row["source_dataset_id"], "raw")
        for row in rows
        if not _find_rule_violations(row)
    )
    panel = _build_expected_panel(rows)
    for key, row in _deduplicate_valid_rows(rows).items():
        prices = panel[key[:3]] if row["price"] is not None else {}
        has_margin = prices.get("retail") is not None and bool(prices["wholesale"])
        targets = [
            "long",
            *["wide", "fact_price"] * bool(prices),
            *["results"] * has_margin,
        ]
        counts.update((row["source_dataset_id"], target) for target in targets)
    lineage_rows = ingest.job_archive_lineage(spark, sample_dir).collect()
    assert Counter(row[:3:2] for row in lineage_rows) == {
        (entry["dataset_id"], entry["sha256"]): 8
        for entry in manifest
        if entry["status"] == "ok"
    }
    assert {
        (row.dataset_id, row.target): row.n_records
        for row in lineage_rows
        if row.n_records
    } == counts


def test_delivery_revisions_match_full_panel_diff(spark, sample_dir, delivery):
    manifest, rows = delivery
    stored_rows = records(read_table(sample_dir, "raw_prices").sort_by("row_id"))
    loaded_versions = {
        (row["source_dataset_id"], row["source_file_sha256"]) for row in stored_rows
    }
    is_replaced = {
        entry["dataset_id"]: entry["status"] == "ok"
        and (entry["dataset_id"], entry["sha256"]) not in loaded_versions
        for entry in manifest
    }
    stored_rows = [
        row
        for row in stored_rows
        if row["source_dataset_id"] in is_replaced
        and re.fullmatch("[0-9a-f]{64}", row["source_file_sha256"])
    ]
    retained_rows, incoming_rows = (
        [
            row
            for row in source_rows
            if is_replaced[row["source_dataset_id"]] == replaced
        ]
        for source_rows, replaced in ((stored_rows, False), (rows, True))
    )
    panels = {
        "old": _build_expected_panel(stored_rows),
        "new": _build_expected_panel(retained_rows + incoming_rows),
    }
    expected = [
        {
            **dict(zip(("state", "commodity", "date"), key)),
            "change": (
                "added"
                if key not in panels["old"]
                else "removed" if key not in panels["new"] else "revised"
            ),
            **{
                f"{version}_{market}": panel.get(key, {}).get(market)
                for version, panel in panels.items()
                for market in ("retail", "wholesale")
            },
        }
        for key in panels["old"] | panels["new"]
        if panels["old"].get(key) != panels["new"].get(key)
    ]
    assert expected
    assert_same_rows(ingest.job_delivery_revisions(spark, sample_dir), expected)
