"""Input tables for tests. All quotes, airport codes and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from farewright.schemas import FARE_QUOTES, QUOTE_FEED, SERVED_ESTIMATES

SCHEMAS = {
    "fare_quotes": to_arrow_schema(FARE_QUOTES),
    "quote_feed": to_arrow_schema(QUOTE_FEED),
    "served_estimates": to_arrow_schema(SERVED_ESTIMATES),
    "quote_lines": pa.schema(
        {"file_name": "string", "line_no": "int64", "line_text": "string"}
    ),
    "airports": pa.schema(
        {
            "airport_code": "string",
            "airport_name": "string",
            "region_name": "string",
            "utc_offset_hours": "int32",
        }
    ),
}

START = datetime(2025, 2, 1, tzinfo=timezone.utc)

HUGE_FARE = 25_000.0

# The last two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_CODES = [
    None,
    "",
    "aaaa",
    "AAAA ",
    " BBBB",
    "ÄAAA",
    "007",
    "7",
    "../x",
    "￮",
    "\U0001f6eb",
]
EDGE_CASE_FARES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    9.99,
    HUGE_FARE,
]
EDGE_CASE_TEXT = [
    None,
    "",
    " padded ",
    'a "b", c',
    "x\ny",
    "x\r\ny",
    "x\ry",
    "back\\slash\\",
    "#1",
    '"',
]
EDGE_CASE_LISTS = [
    None,
    "",
    "None",
    "1||",
    "||",
    "1|||2",
    "400||500",
    "1234567890123456",
    "900\n",
    "٩٠٠",
]
EDGE_CASE_VALUES = {
    "leg_id": ["", "HOT", "hot ", "#leg"],
    "search_date": [None, date(2023, 12, 31), date(2024, 2, 29), date(2026, 1, 1)],
    "flight_date": [None, date(2024, 12, 31), date(1969, 12, 31)],
    "starting_airport": [*EDGE_CASE_CODES, "__HIVE_DEFAULT_PARTITION__", "x" * 300],
    "destination_airport": EDGE_CASE_CODES,
    "travel_duration": [
        *(
            None,
            "",
            "P",
            "PT",
            "P2W",
            "PT1.5H",
            "PT30M2H",
            "PT1H30M45S",
            "pt1h",
            " PT1H",
        ),
        *("-PT1H", "PT1H\n", "PT٣H", "P1DT2H3M", "PT007M", "PT3000000000M"),
    ],
    "elapsed_days": [None, -1, 2],
    "is_basic_economy": [None],
    "is_refundable": [None, True],
    "is_non_stop": [None],
    "base_fare": EDGE_CASE_FARES,
    "total_fare": EDGE_CASE_FARES,
    "seats_remaining": [None, 0, -(2**31), 2**31 - 1],
    "total_travel_distance": [None, 0],
    "segments_arrival_airport_code": [None, "", "CCCC||", "CCCC||BBBB", "bbbb"],
    "segments_departure_time_epoch_seconds": EDGE_CASE_LISTS,
    "segments_arrival_time_epoch_seconds": EDGE_CASE_LISTS,
    "segments_distance": EDGE_CASE_LISTS,
    "segments_equipment_description": [
        *EDGE_CASE_TEXT,
        "\U0001f6eb Ø",
        'long, "quoted" ' * 2000,
    ],
    "segments_cabin_code": EDGE_CASE_TEXT,
}
EDGE_CASE_FIELDS = [
    *(
        "",
        "N/A",
        "9+",
        "1,204.60",
        "947.0",
        "947.00",
        "+7",
        "-0",
        " 7",
        "7 ",
        "1e3",
        "1E-2",
        ".5",
    ),
    *(
        "5.",
        ".",
        "NaN",
        "nan",
        "Infinity",
        "1d",
        "0x10",
        "٣",
        "2147483647",
        "2147483648",
    ),
    *("-2147483648", "9223372036854775808", "TRUE", "fAlSe", "t", "yes", "2024-02-29"),
    *(
        "2023-02-29",
        "2024-1-5",
        "01/05/2024",
        "2024-01-05 10:00",
        "2024-01-05Tx",
        "2024-01-05x",
    ),
    *("0000-01-01", 'say "hi"'),
]


def quote(**changes) -> dict:
    """Return a valid quote with optional column overrides."""
    return {
        "leg_id": "leg",
        "search_date": date(2024, 3, 1),
        "flight_date": date(2024, 3, 11),
        "starting_airport": "AAAA",
        "destination_airport": "BBBB",
        "travel_duration": "PT2H",
        "elapsed_days": 0,
        "is_basic_economy": False,
        "is_refundable": False,
        "is_non_stop": True,
        "base_fare": 100.0,
        "total_fare": 130.0,
        "seats_remaining": 5,
        "total_travel_distance": 900,
        "segments_departure_time_epoch_seconds": "1000",
        "segments_arrival_time_epoch_seconds": "8200",
        "segments_arrival_airport_code": "BBBB",
        "segments_distance": "900",
        "segments_equipment_description": "Jet",
        "segments_cabin_code": "coach",
    } | changes


def message(quote_id: int, hours: float = 0, **changes) -> dict:
    """Return a feed message quoted and received the given number of hours after START."""
    timestamp = START + timedelta(hours=hours)
    return (
        quote(quote_id=quote_id, quoted_at=timestamp, received_at=timestamp) | changes
    )


def estimate(
    estimate_id: int, quote_id: int | None, value: float | None, **changes
) -> dict:
    """Return a served_estimates row with optional column overrides."""
    row = {"estimate_id": estimate_id, "quote_id": quote_id, "estimate": value}
    return row | {"model": "m", "served_at": START} | changes


def make_random_quote(rng: random.Random) -> dict:
    """Generate a valid quote whose total fare is a noisy linear function of its base fare."""
    search_date = date(2024, 1, 1) + timedelta(days=rng.randrange(150))
    base_fare = round(rng.uniform(50, 500), 1)
    return quote(
        leg_id=f"leg{rng.randrange(150)}",
        search_date=search_date,
        flight_date=search_date + timedelta(days=rng.randrange(6)),
        starting_airport=rng.choice(["AAAA", "BBBB"]),
        destination_airport=rng.choice(["AAAA", "BBBB", "BBBB", "CCCC", "DDDD"]),
        travel_duration=f"PT{rng.randrange(1, 4)}H",
        is_basic_economy=rng.random() < 0.3,
        is_non_stop=rng.random() < 0.5,
        base_fare=base_fare,
        total_fare=round(base_fare * 1.1 + 20 + rng.gauss(0, 3), 1),
        seats_remaining=rng.randrange(10),
    )


def make_random_quotes(count: int, seed: int = 1, **changes) -> list[dict]:
    """Generate random quotes, applying the same column overrides to each."""
    rng = random.Random(seed)
    return [make_random_quote(rng) | changes for _ in range(count)]


def csv_line(fields: Sequence[object]) -> str:
    """Format fields as a single CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def file_lines(
    file_name: str, lines: Sequence[str], first_line_no: int = 1
) -> list[dict]:
    """Return the quote_lines rows for one input file."""
    numbered_lines = enumerate(lines, first_line_no)
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def _make_edge_case_quote(rng: random.Random) -> dict:
    row = make_random_quote(rng)
    for name in rng.sample(sorted(EDGE_CASE_VALUES), rng.choice([0, 0, 1, 2, 3])):
        row[name] = rng.choice(EDGE_CASE_VALUES[name])
    return row | ({"leg_id": "hot"} if rng.random() < 1 / 3 else {})


def _make_edge_case_feed(rng: random.Random, history: list[dict]) -> list[dict]:
    feed = []
    for quote_id in range(-5, 400):
        row = message(
            quote_id,
            rng.randrange(24 * 24) + rng.choice([0, 0.75]),
            **_make_edge_case_quote(rng),
        )
        row["received_at"] += timedelta(
            seconds=rng.choice([0, 0, -5, 3600, 3600.000001, 400_000])
        )
        if quote_id % 3 == 0:
            existing_quote = rng.choice(history[:25])
            row |= {name: existing_quote[name] for name in ("leg_id", "search_date")}
            row["quoted_at"] = rng.choice([None, START, row["quoted_at"]])
        if quote_id % 20 == 1:
            row["destination_airport"] = rng.choice(["NEWA", "NEWB", "newa"])
        feed.append(row)
    return feed + rng.sample(feed, 40) + [message(1000, 30)] * 200


def _make_edge_case_estimates(rng: random.Random) -> list[dict]:
    estimates = [
        estimate(
            estimate_id,
            rng.choice(
                [1000, rng.randrange(-5, 400), rng.randrange(-5, 400), None, 9999]
            ),
            rng.choice(
                [
                    *EDGE_CASE_FARES,
                    130.0,
                    130.0005,
                    *(rng.uniform(0, 1100) for _ in range(20)),
                ]
            ),
            model=rng.choice(
                ["a", "a", "a", "A", "b", "b", "b ", "", "￮", "\U0001f6eb", "c.`d"]
            ),
            served_at=START + timedelta(hours=rng.randrange(0, 96, 7)),
        )
        for estimate_id in range(1500)
    ]
    constant_label_estimates = [
        estimate(2000, 1000, 130.0, model="exact"),
        estimate(2001, 1000, 130.0, model="exact"),
        estimate(2002, 1000, 131.0, model="off"),
    ]
    return (
        estimates
        + constant_label_estimates
        + rng.sample(estimates, 100)
        + constant_label_estimates[-1:] * 300
    )


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    column_names = FARE_QUOTES.names
    header = csv_line(column_names)

    def make_line(columns: Sequence[str], **changes) -> str:
        row = make_random_quote(rng) | changes
        return csv_line([row.get(name) for name in columns])

    typed_columns = [
        "search_date",
        "elapsed_days",
        "is_non_stop",
        "base_fare",
        "leg_id",
    ]
    valid_line = make_line(column_names)
    malformed_lines = [
        "",
        header,
        valid_line + ",",
        valid_line[:40],
        '"' + valid_line,
        'a"b' + valid_line,
        '"a"b' + valid_line,
        " ",
    ]
    long_line = make_line(
        column_names, segments_equipment_description='long, "quoted" ' * 2000
    )
    files = {
        "large.csv": [
            header,
            *(make_line(column_names) for _ in range(200)),
            valid_line,
            valid_line,
            long_line,
        ],
        "broken.csv": [header, *malformed_lines, valid_line],
        "values.csv": [
            csv_line(typed_columns),
            *(csv_line([field] * 5) for field in EDGE_CASE_FIELDS),
        ],
        "types.csv": [
            csv_line(range(len(EDGE_CASE_FIELDS))),
            csv_line(EDGE_CASE_FIELDS),
        ],
        "mixed.csv": [
            "a,b,c,d,e",
            "1,1,1,true,2024-01-01",
            "7.0,3000000000,N/A,1,",
            '"",,,,',
        ],
        "reversed.csv": [csv_line(column_names[::-1]), make_line(column_names[::-1])],
        "renamed.csv": [
            'legId,"TOTAL__FARE",leg_id,"odd, name",',
            "x,1.5,y,z,",
            ",,,,",
        ],
        "header only.csv": [header],
        "empty header.csv": ["", "a", "a,b", ""],
        "bad header.csv": ['legID,"x', "a,b", 'legID,"x', ""],
        "one column.csv": ["legID", '""', "x"],
    }
    rows_per_file = (
        file_lines(name, lines, rng.randint(-1, 3)) for name, lines in files.items()
    )
    return [row for rows in rows_per_file for row in rows]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all five tables with edge cases, duplicates and a hot key on a third of the random quotes."""
    rng = random.Random(7)
    history = [_make_edge_case_quote(rng) for _ in range(900)]
    history += [
        quote(**{name: value})
        for name, values in EDGE_CASE_VALUES.items()
        for value in values
    ]
    history += rng.sample(history, 50) + [quote(leg_id="hot")] * 500
    tables = {
        "fare_quotes": history,
        "quote_feed": _make_edge_case_feed(rng, history),
        "served_estimates": _make_edge_case_estimates(rng),
        "quote_lines": _make_edge_case_lines(rng),
        "airports": [
            {"airport_code": code, "airport_name": code.title(), "region_name": region}
            for code, region in {"AAAA": "North", "BBBB": "South", "CCCC": None}.items()
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def make_learnable_history() -> list[dict]:
    """Generate quotes with a learnable signal, plus duplicates and a row per edge-case value."""
    rng = random.Random(11)
    history = []
    for leg in range(500):
        destination_index = rng.randrange(36)
        miles = rng.randrange(200, 3000)
        itinerary = make_random_quote(rng) | {
            "leg_id": f"leg{leg}",
            "destination_airport": f"D{destination_index:03d}",
            "travel_duration": f"PT{miles // 400}H{rng.randrange(60)}M",
            "total_travel_distance": miles,
        }
        mean_fare = (
            150 + 0.05 * miles + 40 * (destination_index % 2) + rng.uniform(-60, 60)
        )
        for days in range(8):
            base_fare = mean_fare + rng.uniform(-70, 70)
            fares = {
                "base_fare": base_fare,
                "total_fare": 1.1 * base_fare + rng.gauss(20, 3),
            }
            search_date = itinerary["search_date"] - timedelta(days=days)
            history.append(itinerary | fares | {"search_date": search_date})
    for name, values in EDGE_CASE_VALUES.items():
        # Exclude HUGE_FARE: a single outlier at 100x the typical fare would dominate every metric.
        history += [
            rng.choice(history) | {name: value}
            for value in values
            if value != HUGE_FARE
        ]
    return history + rng.sample(history, 100) + history[:1] * 300


def add_file(data_dir: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Append one Parquet file to a table in the data directory."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    file_index = len(list(path.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(list(rows), SCHEMAS[table]),
        path / f"{file_index:04d}.parquet",
    )


def write_tables(data_dir: Path | str, files: int = 3, **tables: Sequence[dict]) -> str:
    """Write each table round-robin across `files` Parquet files and return the data directory."""
    for name, rows in tables.items():
        for file_index in range(files):
            add_file(data_dir, name, rows[file_index::files])
    return str(data_dir)
