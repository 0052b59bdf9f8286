"""Small edge-case versions of the standard tables.

All names, prices, archives and log lines are synthetic test data. Malformed records are
intentional.
"""

import io
import json
import random
import zipfile
from datetime import UTC, date, datetime, timedelta

NAN, INF = float("nan"), float("inf")
DIGEST = "ab" * 32
HEADER = "date,state,market,commodity,price,unit,note"

# Code point order differs from UTF-16 order for the last two names, and from any locale collation for the others.
STATES = [
    "Alder",
    "Alder ",
    "Birch, Outer",
    "C.T. Cedar",
    "d'Elm",
    "Ñandu",
    "Ａsh",
    "\U0001d400sh",
]
COMMODITIES = ["Onion", 'Rye "No. 1"', "Pea/Bean Mix", "pea-bean mix", "Maté \\ Leaf"]


def build_all_tables():
    registry, landed_archives = build_registry_and_archives()
    return {
        "price_panel": price_panel(),
        "raw_prices": raw_prices(),
        "price_feed": price_feed(),
        "source_registry": registry,
        "landed_archives": landed_archives,
        "state_register": state_register(),
        "interventions": interventions(),
        "selections": selections(),
        "lineage_log": lineage_log(),
    }


def price_panel():
    rng, rows = random.Random(1), []
    days = [
        date(2020, 11, 28) + timedelta(offset)
        for offset in (0, 1, 2, 3, 5, 33, 34, 35, 70, 71, 130, 800, 801)
    ]
    for c, commodity in enumerate(COMMODITIES):
        for s, state in enumerate(STATES):
            for day in days:
                if rng.random() < 0.15 + 0.07 * s:
                    continue
                # The first two commodities use whole-number prices to produce many ties; the others have none.
                decimals = 0 if c < 2 else 6
                wholesale = round(rng.uniform(18, 22) + 5 * c, decimals)
                retail = round(
                    wholesale * (1.05 + 0.03 * s * (c != 4) + rng.uniform(0, 0.1)),
                    decimals,
                )
                retail = rng.choice([retail] * 30 + [None, NAN, retail * 10])
                wholesale = rng.choice([wholesale] * 30 + [None, NAN, 0.0])
                rows.append((state, commodity, day, retail, wholesale))
    rows += [(state, "Flat", day, 11.3, 10.1) for state in STATES[:3] for day in days]
    rows += [
        ("Alder", "One state", day, 12.0 + index, 10.0)
        for index, day in enumerate(days[:3])
    ]
    rows += [
        (state, "One row each", days[0], 12.0 + index, 10.0)
        for index, state in enumerate(STATES[:3])
    ]
    rows += [
        ("Alder", "Unpriced", days[0], None, NAN),
        ("Retail only", "Onion", days[0], 25.0, None),
    ]
    rows += [
        ("", "", days[1], 0.0, 4.0),
        ("", "Onion", days[1], 21.0, 21.0),
        ("Line\r\nbreak", "Onion", days[2], 23.0, 20.0),
    ]
    rng.shuffle(rows)
    return rows


def raw_prices():
    def make_row(
        day="01-03-2021",
        state="Alder",
        market="Retail",
        commodity="Onion",
        price="41.5",
        unit="kg",
        dataset_id=1,
        digest=DIGEST,
    ):
        return (
            day,
            state,
            market,
            commodity,
            price,
            unit,
            None,
            dataset_id,
            digest,
            "2025-01-06T00:00:00+00:00",
        )

    rng = random.Random(2)
    rows = [
        make_row(price=None),
        make_row(price="41.50", dataset_id=2),
        make_row(price=None),
        make_row(market="Wholesale", price="0"),
    ]
    rows += [
        make_row("02-03-2021", price="NA"),
        make_row("02-03-2021"),
        make_row("02-03-2021", price="41.50"),
        make_row("02-03-2021", price="9"),
    ]
    invalid_dates = [
        "31-02-2020",
        "29-02-1900",
        "00-01-2020",
        "01-13-2020",
        "01-01-0000",
        "1-01-2020",
        "2020-01-01",
    ]
    rows += [
        make_row(day)
        for day in [
            *invalid_dates,
            "01-01-2020\n",
            "٠١-٠١-٢٠٢٠",
            "",
            None,
            "29-02-2000",
            "10-10-1582",
            "01-01-0001",
        ]
    ]
    rows += [
        make_row("03-03-2021", price=price)
        for price in ["", "-3.5", "1,250.00", ".5", "5.", "1e3", " 5", "5\n", "007"]
    ]
    rows += [
        make_row(state=None, market="retail", unit=None),
        make_row(market=None, commodity=None),
        make_row(dataset_id=999),
    ]
    rows += [
        make_row(digest=DIGEST.upper()),
        make_row(digest=DIGEST[1:]),
        make_row(commodity="No prices", price=None),
    ]
    # The quartiles are 100 and 102, so 108 lies exactly on the upper IQR fence.
    boundary_prices = ["93.9", "100", "100", "100", "101", "102", "102", "108", "108.1"]
    rows += [
        make_row(f"{day + 1:02}-04-2021", commodity="Fenced", price=price)
        for day, price in enumerate(boundary_prices)
    ]
    rows += [
        make_row(
            f"{day + 1:02}-04-2021", commodity="Flat", price="7.1" if day else "7.2"
        )
        for day in range(30)
    ]
    rows += [
        make_row(f"0{day + 1}-04-2021", commodity="Tied units", unit=unit)
        for day, unit in enumerate("bBbB")
    ]
    for _ in range(400):
        market = rng.choice(["Retail", "Wholesale"])
        price = rng.choice([40, 41, 42, 43, 44] * 5 + [400]) * (
            90 if market == "Wholesale" else 1
        )
        day, series_key = f"{rng.randint(1, 12):02}-05-2021", (
            rng.choice(STATES),
            rng.choice(COMMODITIES[:2]),
        )
        rows.append(
            make_row(
                day,
                series_key[0],
                market,
                series_key[1],
                str(price),
                dataset_id=rng.choice([1, 2]),
            )
        )
    numbered_rows = [(3 * index + 7, *fields) for index, fields in enumerate(rows)]
    rng.shuffle(numbered_rows)
    return numbered_rows


def price_feed():
    rng, rows = random.Random(3), []
    days = [
        date(2020, 11, 28),
        date(2020, 11, 29),
        date(2021, 1, 1),
        date(2024, 12, 31),
        date(2025, 1, 2),
    ]
    for report_id in rng.sample(range(10_000), 420):
        market = rng.choice(["Retail", "Wholesale"] * 12 + ["retail", None])
        price = round(rng.uniform(18, 26), 1) * (100 if market == "Wholesale" else 1)
        rows.append(
            (
                report_id,
                datetime(2024, 12, 31, 23, 58, tzinfo=UTC)
                + timedelta(minutes=rng.choice([0, 1, 2, 3, 3000])),
                rng.choice(days * 6 + [None]),
                rng.choice([*STATES[:3], "Aaron's New State"] * 8 + [None]),
                market,
                rng.choice(["Onion", "Unpriced", "New crop"] * 8 + [None]),
                rng.choice(
                    [price] * 10 + [None, None, NAN, 0.0, -price, price * 10, INF, -INF]
                ),
                rng.choice(["kg"] * 9 + [None]),
            )
        )
    rows += rng.choices(rows, k=80)
    rng.shuffle(rows)
    return rows


def build_zip(members):
    """Return the bytes of an uncompressed ZIP archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def export(csv_content, filename="prices.csv"):
    return build_zip({"metadata.csv": "publisher,nobody\n", filename: csv_content})


def archive_path(dataset_id):
    return f"data/raw/{dataset_id}- export.zip"


def build_registry_and_archives():
    valid_csv = (
        HEADER
        + "\n01-01-2021,Alder,Retail,Onion,25,kg,\n01-01-2021,Alder,Wholesale,Onion,2000,100 kg,\n"
    )
    quoted_csv = (
        '﻿"note",unit,price,commodity,market,state,date\r\n\r\n'
        '"two\r\nlines, ""quoted"" \\",kg,"NA","Rye ""No. 1""",Retail,"Birch, Outer",02-01-2021\r\n'
        'null, kg ,7.5,Maté,Retail,None,02-01-2021\r\n\r\n"",kg,-1,Onion,retail,Alder,2021-01-02\r\n'
        "N/A,kg,30,Onion,Retail,Alder,31-02-2021\r\nNULL,kg,26,Onion,Retail,Alder,01-01-2021"
    )
    contents = [
        export(valid_csv),
        export(quoted_csv, "export/2021 prices.csv"),
        export(HEADER),
        build_zip(
            {
                "prices.csv": valid_csv
                + f"03-01-2021,Alder,Retail,Onion,NaN,kg,{'x' * 200_000}\n",
                "OLD.CSV": "",
                "a.txt": "",
            }
        ),
        b"",
        b"<html>Session expired</html>",
        export(valid_csv)[:-30],
        export(valid_csv).replace(b"Wholesale", b"Wholesalf"),
        export(valid_csv, "prices.CSV"),
        build_zip({"prices.csv": valid_csv, "docs/metadata.csv": ""}),
        export(valid_csv.encode("utf-16")),
        export(valid_csv + "02-01-2021,Alder,Retail,Onion,25,kg\n"),
        export(valid_csv + "02-01-2021,Alder,Retail,Onion,25,kg,,\n"),
        export(valid_csv.replace("note", "Note")),
        export(valid_csv + '02-01-2021,Alder,Retail,Onion,25,kg,"never closed\n'),
        export(""),
    ]
    landed_archives = [
        (
            archive_path(index + 1),
            datetime(2025, 3, 15 + index % 2, tzinfo=UTC),
            content,
        )
        for index, content in enumerate(contents)
    ]
    landed_archives += [
        ("data/raw/1- export (1).zip", landed_archives[0][1], contents[0]),
        ("data/raw/30- EXPORT.zip", landed_archives[0][1], b""),
    ]
    registry = [
        (index + 1, f"Label {index}", archive_path(index + 1))
        for index in range(len(contents))
    ]
    return [
        *registry,
        (30, "Never landed", archive_path(30)),
        (31, "Shares a path", archive_path(1)),
    ], landed_archives


def state_register():
    return [
        ("Alder", date(1950, 1, 1), None, None, None),
        ("Birch, Outer", date(2021, 1, 1), None, "Alder", None),
        ("C.T. Cedar", date(1950, 1, 1), date(2020, 12, 1), None, "Alder"),
        ("d'Elm", date(1950, 1, 1), date(1999, 1, 1), None, "Alder"),
        ("Silent", date(1950, 1, 1), None, None, None),
    ]


def interventions():
    periods = [
        ("Onion", date(2020, 11, 30), date(2021, 1, 1)),
        ("Onion", date(2020, 11, 30), date(2021, 1, 1)),
        ("Onion", date(2020, 12, 1), date(2020, 12, 2)),
        ("Onion", date(2020, 12, 31), date(2021, 1, 2)),
        ("Onion", date(2023, 2, 7), None),
        ("Pea/Bean Mix", date(2021, 2, 6), date(2021, 2, 6)),
        ("Flat", date(2021, 1, 1), None),
        ("pea-bean mix", date(2021, 2, 7), date(2021, 2, 6)),
        ("pea-bean mix", None, date(2021, 2, 6)),
        ("Unknown", date(2021, 1, 1), None),
        (None, date(2021, 1, 1), None),
    ]
    return [
        (index, commodity, None, start, end)
        for index, (commodity, start, end) in enumerate(periods)
    ]


def selections():
    full_range = date(2000, 1, 1), date(2030, 1, 1)
    return [
        (
            1,
            [*STATES, "", "Line\r\nbreak"],
            [*COMMODITIES, "", "Unpriced"],
            *full_range,
        ),
        (
            2,
            ["Alder", None, "Alder", "Nowhere"],
            ["Onion", "Onion", None],
            date(2020, 11, 29),
            date(2021, 1, 1),
        ),
        (
            3,
            ["Alder", None, "Alder", "Nowhere"],
            ["Onion", "Onion", None],
            date(2020, 11, 29),
            date(2021, 1, 1),
        ),
        (4, [], ["Onion"], *full_range),
        (5, ["Alder"], ["Onion"], *reversed(full_range)),
        (-6, ["Alder "], ["Flat"], *full_range),
    ]


def dataset(name, **fields):
    identifier = {"namespace": "test", "name": name}
    facets = {
        "schema": {
            "fields": [
                {"name": field, "type": data_type}
                for field, data_type in fields.items()
            ]
        }
    }
    return {**identifier, "facets": facets} if fields else identifier


def event(
    event_type,
    job_name,
    run_id=None,
    inputs=None,
    outputs=None,
    time="2024-01-01T05:30:00.123456+05:30",
):
    def to_datasets(entries):
        return entries and [
            dataset(entry) if isinstance(entry, str) else entry for entry in entries
        ]

    payload = {
        "eventType": event_type,
        "eventTime": time,
        "run": run_id and {"runId": run_id},
        "job": (
            {"namespace": "test", "name": job_name}
            if job_name is not None
            else {"namespace": "test"}
        ),
        "inputs": to_datasets(inputs),
        "outputs": to_datasets(outputs),
    }
    return json.dumps(
        {name: value for name, value in payload.items() if value is not None}
    )


def lineage_log():
    ingest_inputs = [
        archive_path(1),
        "registry",
        archive_path(2),
        archive_path(2),
        "data/raw/3- export.zip\n",
    ]
    valid_event = event(
        "COMPLETE", "ghost", "g1", ["raw"], [dataset("ghost table", a="int")]
    )
    lines = [
        event("START", "ingest", "i1", ingest_inputs),
        event(
            "COMPLETE",
            "ingest",
            "i1",
            ingest_inputs,
            [dataset("raw", a="str", b="str")],
        ),
        *[
            event(
                "COMPLETE",
                f"step {n}",
                f"s{n}",
                [f"t{n - 1}" if n else "raw"],
                [f"t{n}"],
            )
            for n in range(9)
        ],
        event("COMPLETE", "shortcut", None, ["t1", "t1"], ["t6", "side"]),
        event("COMPLETE", "loop é", "l1", ["loop"], ["loop"], time="yesterday"),
        event("COMPLETE", "there", "c1", ["x"], ["y"], time=None),
        event("COMPLETE", "back", "c1", ["y"], ["x"]),
        event("COMPLETE", "reader", "r1", ["only read", "raw"]),
        event(
            "COMPLETE",
            "writer",
            "w1",
            None,
            [dataset("raw", b="str", a="str"), "only written"],
        ),
        event(
            "COMPLETE",
            "ingest",
            "i2",
            ingest_inputs,
            ["raw", dataset("raw", a="int", c="str"), dataset("raw", z="str")],
        ),
        event("START", "ingest", "i3"),
        event("START", "ingest", "i3"),
        event("FAIL", "ingest", "i3"),
        event("START", "reader", "r2"),
        event("COMPLETE", "reader", None, ["only read"]),
        event("START", "never done", "n1"),
        event("START", "no run"),
        event("FAIL", "only failed", "f1"),
        event("COMPLETE", None, "x1", ["raw"], ["nameless"]),
        event(None, "typeless", "x2"),
        event("COMPLETE", "", "e1", [""], [dataset("raw", a="int", c="str")]),
        *[
            "",
            " \t",
            "{}",
            valid_event[:-1],
            valid_event[:-20],
            valid_event + " trailing",
            valid_event + valid_event,
            valid_event.replace('"', "'"),
        ],
    ]
    numbered_lines = [(40_000 * index + 5, line) for index, line in enumerate(lines)]
    random.Random(4).shuffle(numbered_lines)
    return numbered_lines
