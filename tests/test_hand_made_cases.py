"""Tests for lineage, box plots and coverage on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from staplestat.plans import cleaning, description, lineage
from tests.awkward_tables import archive_path, dataset, event
from tests.helpers import write_tables

_ARCHIVES_DATASET_NAME = "data/raw/*.zip (2 commodity files)"
_LINEAGE_EVENTS = {
    1: event("START", "load", "l1"),
    2: event(
        "COMPLETE",
        "load",
        "l1",
        ["old source"],
        [dataset("raw", day="text", price="text")],
    ),
    3: event("COMPLETE", "clean", "c1", ["raw"], [dataset("long", day="date")]),
    4: event("COMPLETE", "report", None, ["long", "brief"], ["brief"]),
    5: event("START", "load", "l2"),
    6: event("FAIL", "load", "l2"),
    7: event(
        "COMPLETE",
        "load",
        "l3",
        [archive_path(1), archive_path(2)],
        [dataset("raw", unit="text", day="date")],
    ),
    8: event("START", "clean", "c2"),
    9: event("COMPLETE", "clean", "c2", ["raw"], ["elsewhere"])[:-1],
}

_EXPECTED_ROWS_BY_QUERY = {
    lineage.latest_complete_runs: [
        ("clean", 3, "c1", ["raw"], ["long"]),
        ("load", 7, "l3", [_ARCHIVES_DATASET_NAME], ["raw"]),
        ("report", 4, None, ["long", "brief"], ["brief"]),
    ],
    lineage.dataset_columns: [
        ("long", 0, "day", "date", "clean", 3),
        ("raw", 0, "unit", "text", "load", 7),
        ("raw", 1, "day", "date", "load", 7),
    ],
    lineage.schema_changes: [
        ("raw", 7, "day", "load", "retyped", "text", "date"),
        ("raw", 7, "price", "load", "removed", "text", None),
        ("raw", 7, "unit", "load", "added", None, "text"),
    ],
    lineage.unfinished_runs: [
        ("clean", "c2", 8, False, True),
        ("load", "l2", 5, True, False),
    ],
    lineage.lineage_downstream: [
        *[
            (archive_path(key), *descendant)
            for key in (1, 2)
            for descendant in (("brief", 3), ("long", 2), ("raw", 1))
        ],
        ("long", "brief", 1),
        ("raw", "brief", 2),
        ("raw", "long", 1),
    ],
    lineage.stale_jobs: [
        ("clean", 3, True, 0),
        ("load", 7, False, None),
        ("report", 4, True, 1),
    ],
    lineage.lineage_nodes: [
        (0, _ARCHIVES_DATASET_NAME),
        (1, "raw"),
        (2, "long"),
        (3, "brief"),
    ],
    lineage.job_lineage_graph: [
        ("clean", 0, 0, "raw", "long", 1, 2),
        ("load", 0, 0, _ARCHIVES_DATASET_NAME, "raw", 0, 1),
        ("report", 0, 0, "long", "brief", 2, 3),
        ("report", 1, 0, "brief", "brief", 3, 3),
    ],
}


@pytest.mark.parametrize("query", _EXPECTED_ROWS_BY_QUERY)
def test_lineage(spark, tmp_path, query):
    input_dir = write_tables(tmp_path, lineage_log=list(_LINEAGE_EVENTS.items()))
    assert (
        sorted(map(tuple, query(spark, input_dir).collect()))
        == _EXPECTED_ROWS_BY_QUERY[query]
    )


def test_box_plot_whiskers_end_at_most_extreme_margins_within_fences(spark, tmp_path):
    panel = [
        ("A", "p", date(2021, 1, day), 1.0 + margin, 1.0)
        for day, margin in enumerate([0, 3, 4, 5, 8], 1)
    ]
    panel += [
        ("B", "p", date(2021, 1, 1), 41.0, 1.0),
        ("B", "p", date(2021, 1, 2), 2.0, 0.0),
    ]
    assert sorted(
        map(
            tuple,
            description.box_stats(
                spark, write_tables(tmp_path, price_panel=panel)
            ).collect(),
        )
    ) == [
        ("commodity", "p", 6, 3.25, 4.5, 7.25, 0, 8, 1),
        ("state", "A", 5, 3, 4, 5, 0, 8, 0),
        ("state", "B", 1, 40, 40, 40, 40, 40, 0),
    ]


def test_coverage_counts_only_days_within_state_validity_period(spark, tmp_path):
    days = [date(2021, 1, day) for day in range(1, 11)]
    panel = [("Young", "p", days[index], 2.0, 1.0) for index in (0, 6, 7)] + [
        ("Young", "p", days[8], None, 1.0)
    ]
    panel += [
        ("Gone", "p", days[9], 2.0, float("nan")),
        ("Unlisted", "p", days[3], 2.0, 1.0),
    ]
    register = [
        ("Young", days[6], None, None, None),
        ("Gone", date(2019, 1, 1), date(2020, 1, 1), None, None),
    ]
    coverage_df = cleaning.series_coverage(
        spark, write_tables(tmp_path, price_panel=panel, state_register=register)
    )
    assert sorted(map(tuple, coverage_df.collect())) == [
        ("Gone", "p", 1, days[9], days[9], 0, 1, 0, None),
        ("Unlisted", "p", 1, days[3], days[3], 0, 0, None, None),
        ("Young", "p", 4, days[0], days[8], 1, 0, 4, 0.5),
    ]
