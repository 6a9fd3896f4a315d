"""A small archive covering every edge case that the formats allow.

All of the data, including the deliberately corrupted lines, is synthetic.
"""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa

from isohyet.schema import CORE_ELEMENTS, FEED_SCHEMA, OBSERVATION_SCHEMA
from tests.builders import (
    make_arrow_table,
    format_inventory_line,
    make_feed_message,
    make_observation,
    make_daily_series,
    format_station_line,
    write_parquet,
)

LONG_RECORD_STATION_IDS = [
    "NZA00000000",
    "NZT00000001",
    "NZT00000002",
    "UST00000001",
    "AYT00000001",
]
SHORT_RECORD_STATION_IDS = [
    "NZT00000003",
    "NZT00000004",
    "AYT00000002",
    "UST00000002",
    "QQT00000009",
]
EDGE_CASE_IDS = [
    None,
    "",
    "N",
    "nzt00000001",
    "NZT00000001 ",
    "\U0001d518ST0000001",
    "ＵST0000001",
]
EDGE_CASE_DATES = [None, dt.date(1, 1, 1), dt.date(1582, 10, 10), dt.date(9999, 12, 31)]
EDGE_CASE_ELEMENTS = [None, "", "prcp", "TMAX ", "TAVG"]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, -9999.0, -0.0, 0.125]

POSITIONS = {
    "NZA00000000": (-41.5, 179.99),
    "NZT00000001": (-41.5, -179.99),
    "NZT00000002": (-41.5, 180.0),
    "NZT00000003": (-41.5, -180.0),
    "NZT00000004": (-41.6, 179.95),
    "AYT00000001": (-90.0, 12.0),
    "AYT00000002": (-89.99, -170.0),
    "AYT00000003": (-90.0, -101.0),
    "AYT00000004": (-89.9999, 0.0001),
    "AYT00000005": (-89.9999, 0.0002),
    "UST00000001": (90.0, 180.0),
    "UST00000002": (0.0, 0.0),
    "UST00000003": ("-0.0", "-.5"),
    "\U0001d518ST0000001": (0.0, 0.01),
    "ＵST0000001": (0.0, -0.01),
    "FAT00000001": (10.0, 20.0),
    "FAT00000002": (-10.5, -160.0),
    "SPT00000001": (5.0, 5.0),
    "SPT00000002": (5.0, 5.0),
    "N": (1.0, 1.0),
}

EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    ",",
    "  ,",
    "ID,DATE,ELEMENT,VALUE,M,Q,S,TIME",
    "NZT00000001,20170229,TMAX,1e3,,,S,0900",
    "NZT00000001,00000101,TMAX,NaN,,,S,0900",
    "NZT00000001,00010101,TMIN, +1. ,,,S,0000",
    "NZT00000001,15821010,TMIN,.5,,,S,2400",
    "NZT00000001,99991231,TMIN,-0,,,S,",
    "NZT00000001,2017-1-5,TMAX,12d,,,S,",
    "NZT00000001,20170105 ,TMAX,7\u0085,,,S,",
    "NZT00000001,٢٠١٧٠١٠٥,TMAX,٧,,,S,",
    'NZT00000001,20170105,TMAX,1.2.3,"a, b\\,"",\t',
    "NZT00000001,20170105,TMAX,.,#, ,é,null",
    "NZT00000001,20170106,PRCP,5" + "," * 30_000,
    "NZT00000001,20170107,PRCP",
    ",,PRCP,,,,,",
    '#",20170107,PRCP,3,,,,',
    "  T00000001,20170107,PRCP,4,,,,",
]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write the seven edge-case tables and return their directory."""
    for name, table in awkward_tables().items():
        write_parquet(output_dir / f"{name}.parquet", table)
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write the seven tables with no rows and return their directory."""
    for name, table in awkward_tables().items():
        write_parquet(output_dir / f"{name}.parquet", table.schema.empty_table())
    return str(output_dir)


def awkward_tables() -> dict[str, pa.Table]:
    """Build the seven edge-case tables deterministically, keyed by name."""
    rng = random.Random(11)
    daily_rows = _generate_daily_rows(rng)
    years, lines = zip(*_generate_daily_lines(rng, daily_rows))
    countries = [
        "NZ New Zealand",
        "NZ New Zealand  ",
        "NZ Aotearoa",
        "US United States",
        "",
        "FA",
    ]
    countries += [
        "AY Ice [United States}",
        "SP Ice [United States}",
        "WQ Atoll [United States] ",
    ]
    countries += [
        "XA [United States] no more",
        "XB " + "x" * 35 + " [United States]",
        "   Nowhere",
    ]
    states = ["TX TEXAS", "TX TEXAS", "TX TEJAS", "WY TEXAS", "", "OK"]
    return {
        "daily": make_arrow_table(daily_rows, OBSERVATION_SCHEMA),
        "daily_lines": pa.table(
            {"file_year": pa.array(years, pa.int32()), "line": lines}
        ),
        "daily_feed": make_arrow_table(
            _generate_feed_messages(rng, daily_rows), FEED_SCHEMA
        ),
        "station_lines": pa.table({"line": _generate_station_lines(rng)}),
        "inventory_lines": pa.table({"line": _generate_inventory_lines(rng)}),
        "country_lines": pa.table({"line": countries}),
        "state_lines": pa.table({"line": states}),
    }


def _generate_daily_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for station_id in LONG_RECORD_STATION_IDS + SHORT_RECORD_STATION_IDS:
        start, n_days = (
            ("2011-01-01", 2557)
            if station_id in LONG_RECORD_STATION_IDS
            else ("2015-11-20", 250)
        )
        for element in CORE_ELEMENTS:
            values = (
                _generate_element_value(rng, element, day) for day in range(n_days)
            )
            rows += make_daily_series(station_id, start, element, values)
    rows += make_daily_series(
        "AYT00000003", "2015-12-01", "TMAX", [0.1] * 40 + [None] * 14 + [0.1]
    )
    rows += make_daily_series("AYT00000004", "2015-12-01", "TMAX", [5, *[None] * 15, 6])
    rows += make_daily_series("ONE00000001", "2009-03-01", "PRCP", [4])
    rows += [_corrupt_observation(rng, row) for row in rng.sample(rows, 4000)]
    rows += rng.sample(rows, 500) + [rows[0]] * 300
    rng.shuffle(rows)
    return rows


def _generate_element_value(rng: random.Random, element: str, day: int) -> int | None:
    if rng.random() < 0.03:
        return None
    if element in ("TMAX", "TMIN"):
        baseline = 200 if element == "TMAX" else 60
        return round(rng.gauss(baseline + 80 * math.sin(day / 58.1), 45))
    return rng.choice([0, 0, 0, 9, 10, rng.randrange(300)])


def _corrupt_observation(rng: random.Random, row: tuple) -> tuple:
    """Return a copy of an observation with edge-case values in one or two columns."""
    replacements = [
        EDGE_CASE_IDS,
        EDGE_CASE_DATES,
        EDGE_CASE_ELEMENTS,
        EDGE_CASE_VALUES,
    ]
    replacements += [["T"], ["X", ""], [None, "G"], ["0700"]]
    corrupted_row = list(row)
    for column_index in rng.sample(range(8), rng.choice([1, 2])):
        corrupted_row[column_index] = rng.choice(replacements[column_index])
    return tuple(corrupted_row)


def _generate_daily_lines(
    rng: random.Random, daily_rows: list[tuple]
) -> list[tuple[int, str]]:
    def format_field(value) -> str:
        if isinstance(value, dt.date):
            return value.isoformat().replace("-", "")
        return "" if value is None else str(value)

    sample = rng.sample(daily_rows, 600)
    lines = [
        ",".join(map(format_field, row))
        for row in sample + [_corrupt_observation(rng, row) for row in sample]
    ]
    return [
        (rng.choice([2009, 2012, 2015, 2017]), line)
        for line in (lines + EDGE_CASE_LINES) * 2
    ]


def _generate_feed_messages(rng: random.Random, daily_rows: list[tuple]) -> list[tuple]:
    new_readings = [
        make_observation(
            station_id, dt.date(2018, 1, day), element, rng.randrange(-200, 500)
        )
        for station_id in LONG_RECORD_STATION_IDS
        for day in range(1, 21)
        for element in CORE_ELEMENTS
    ]
    readings = new_readings + rng.sample(daily_rows, 200)
    readings += [_corrupt_observation(rng, row) for row in readings] + rng.sample(
        readings, 100
    )
    rng.shuffle(readings)
    messages = []
    for feed_id, reading in enumerate(readings):
        offset_hours = rng.randrange(-20, 150) * 24 + rng.choice(
            [0, 0, 0, 1e-9, -1e-9, 13.5]
        )
        envelope = make_feed_message(
            feed_id, offset_hours, None, None, None, None, withdrawn=rng.random() < 0.1
        )
        messages.append((*envelope[:3], *reading))
    messages.append(
        make_feed_message(-1, 5, "ONE00000001", "2009-03-01", "PRCP", 4, withdrawn=True)
    )
    messages += rng.sample(messages, 150)
    rng.shuffle(messages)
    return messages


def _generate_station_lines(rng: random.Random) -> list[str]:
    positions = list(POSITIONS.items())
    positions += [
        (f"CHT{n:08d}", (48.0, f"{179.8 - 0.012 * n:.4f}")) for n in range(60)
    ]
    positions += [(f"HOT{n:08d}", (20.0, 30.0)) for n in range(30)]
    positions += [
        (f"DET{n:08d}", (f"{rng.gauss(20, 0.02):.4f}", f"{rng.gauss(30, 0.02):.4f}"))
        for n in range(120)
    ]
    positions += [
        (None, (3.0, 3.0)),
        ("NZT00000004", (-41.6, 179.96)),
        ("NZT00000004", (-95, 0)),
    ]
    positions += [
        ("BAD00000001", (None, 4.0)),
        ("BAD00000002", ("1e1", "NaN")),
        ("QQ", (1, 181)),
    ]
    lines = [
        format_station_line(
            station_id,
            *position,
            rng.choice([None, -999.9, 12.5, "x"]),
            rng.choice([None, "TX", "WY", "ZZ", "OK"]),
            rng.choice([None, "ÅLESUND  \U0001f327", " ALPHA, BAY"]),
            rng.choice([None, None, "GSN", "gsn"]),
            rng.choice([None, "HCN", "CRN", "hcn"]),
            rng.choice([None, "00042"]),
        )
        for station_id, position in positions + positions[:6]
    ]
    return [*lines, *lines[:3], lines[3].ljust(90) + "beyond the fields", "", "   "]


def _generate_inventory_lines(rng: random.Random) -> list[str]:
    years = [None, "19x9", "-201", "0007", 1990, 2001, 2011, 2012, 2017, 2017, 2020]
    lines = [
        format_inventory_line(
            station_id,
            *rng.choice([position, position, (None, 1.0), (91, 0), (12.5, -100.25)]),
            element,
            rng.choice(years),
            rng.choice(years),
        )
        for station_id, position in [
            *POSITIONS.items(),
            (None, (1, 1)),
            ("QQT00000009", (2, 2)),
        ]
        for element in rng.choices([*CORE_ELEMENTS * 3, None, "prcp", "TAVG"], k=6)
    ]
    return [
        *lines,
        *lines[:8],
        format_inventory_line("HOT00000001", None, None, None, 2017),
        "",
    ]
