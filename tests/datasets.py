"""Small raw input tables for tests. All names, values and malformed files are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadflow.sources.schemas import INPUT_SCHEMAS

FETCHED_AT = datetime(2023, 1, 15)
LATER_FETCHED_AT = datetime(2023, 6, 1)


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string, StructType or input table name."""
    if isinstance(schema, str):
        schema = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence | dict]) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(INPUT_SCHEMAS[table_name], rows), path)


def write_inputs(folder: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write all raw input tables to ``folder``. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence | dict]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def point(
    source_order, point_id, name=None, road_reference=None, county=None, link_id=None
) -> dict:
    """Build a ``points`` row."""
    return {
        "source_order": source_order,
        "point_id": point_id,
        "name": name,
        "road_reference": road_reference,
        "county_name": county,
        "link_id": link_id,
    }


def traffic(point_id, year, month, mdt, coverage=100.0, fetched_at=FETCHED_AT) -> tuple:
    """Build a ``monthly_traffic`` row."""
    return point_id, year, month, mdt, coverage, fetched_at


def index(
    point_id,
    year,
    month,
    percent_change,
    base_volume,
    calculation_volume,
    day_type="ALL",
    period="month",
    fetched_at=FETCHED_AT,
) -> tuple:
    """Build a ``point_indices`` row."""
    return (
        point_id,
        year,
        month,
        day_type,
        period,
        None,
        percent_change,
        base_volume,
        calculation_volume,
        fetched_at,
    )


def body(*entries: dict) -> str:
    """Build the JSON body of an index response."""
    return json.dumps({"indices": entries})


# Malformed JSON that would parse, or appear complete, if wrapped in an array inside an object.
JSON_INJECTION_BODIES = [
    '{"indices":[{"month":7}]}],"x":[1',
    '{"indices":[]}],"closed":true}<html>',
    '{}],"parts":[{},{"indices":[]}',
]


def build_worked_example() -> dict[str, list]:
    """Build a dataset of six points and three routes, small enough to verify by hand."""
    return {
        "points": [
            point(1, "T1", "E10 ÅSEN", "EV10 S1D1 m100", "Nordland", 100),
            point(2, "T1", "DUPLIKAT", "EV10 S1D1 m100", "Nordland", 100),
            point(3, "T2", "NORD-ØST (FV27)", "FV27 S2D1 m5", "Innlandet", 101),
            point(4, "T3", "FV82 ØYA", "FV82 S1D1 m9", "Nordland", 200),
            point(5, "T4", "BRUA", "FV82 S3D1 m1", "Nordland", 200),
            point(6, "T5", "KAPP E69", "EV69 S1D1 m7", "Finnmark", 999),
            point(7, "T6", "STILLE", "EV10 S2D1 m3", "Nordland", 100),
        ],
        "point_spans": [("T1", datetime(2017, 3, 1))],
        "routes": [
            (1, "Alfa", b"\x01\x02\x00\xff"),
            (2, "Beta", None),
            (3, "Gamma", b""),
        ],
        "route_links": [
            (1, 100, 1, "Alfa", 58400),
            (2, 101, 1, "Alfa", 58400),
            (3, 101, 2, "Beta", 12500),
            (4, 200, 2, "Beta", 12500),
            (5, 300, 3, "Gamma", 9000),
        ],
        "monthly_traffic": [
            traffic("T1", 2021, 7, 900),
            traffic("T1", 2022, 6, 800),
            traffic("T1", 2022, 7, 1000),
            traffic("T1", 2022, 8, 901, 51),
            traffic("T2", 2022, 6, 2000, 50),
            traffic("T2", 2022, 7, 1000),
            traffic("T2", 2022, 8, 3000),
            traffic("T3", 2022, 7, 500),
            traffic("T4", 2022, 5, 100, None),
            traffic("T4", 2022, 7, 700),
            traffic("T5", 2022, 6, 10),
            traffic("T5", 2022, 7, 15),
        ],
        "point_indices": [
            index("T1", 2021, 7, -10, 1000, 900),
            index("T1", 2022, 6, 0.25, 400, 401),
            index("T1", 2022, 7, 10, 100, 110),
            index("T1", 2022, 8, -10, 500, 450),
            index("T1", 2022, 9, 99, 100, 199),
            index("T1", 2022, 7, 99, 100, 199, "WEEKEND"),
            index("T1", 2022, 7, 99, 100, 199, period="year_to_date"),
            index("T2", 2022, 6, 0, 600, 600),
            index("T2", 2022, 7, 50, 300, 450),
            index("T2", 2022, 8, 0, 500, 500),
            index("T3", 2022, 6, None, None, None),
            index("T3", 2022, 7, 25, 200, 250),
            index("T4", 2022, 7, None, None, 50),
            index("T5", 2022, 6, 20, 100, 120),
            index("T5", 2022, 7, 0, 300, 300),
        ],
        "watchlist": [("T5", "Nord"), ("T9", "Ukjent")],
        "point_pins": [("T4",), ("T4",), ("T1",), ("T5",), ("T9",)],
    }


_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "007",
    "E10 ÅSEN",
    "E10 åsen",
    " fv82 øya (FV51) ",
    "KAPP E69 E69",
    'BRUA, "GAMLE"',
    "LINJE\nSKIFT",
    "ÅS V/KAIA",
    "NORD-ØST (FV27)",
    "BAK\\STREK",
    "😀 ČÁŊ",
]
_ROUTE_NAMES = [
    None,
    "",
    "Alfa",
    "Alfa",
    "alfa",
    "Alfa ",
    "Åsen",
    "Aasen",
    'Ø, "vest"',
    "Zeta",
]
_ROAD_REFERENCES = [
    None,
    "",
    "ukjent",
    " EV10 S1D1 m5",
    "EV10",
    "ev10 s2d1 m30",
    "EV10 S10D1 m4 KD1 m2",
    "FV82 S1D2 m0",
    "FV82 S1D2 m0",
    "RV7 S1D1 m1234567890123456789",
    "RV7  S1D1 m1",
]
_TIMESTAMPS = [
    datetime(2021, 12, 31, 23, 59, 59, 999999),
    datetime(2022, 1, 1),
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 9, 30, 23, 59, 59),
    datetime(2022, 10, 1),
    FETCHED_AT,
    LATER_FETCHED_AT,
]
_MDTS = [None, -1, 0, 10, 15, 100, 100, 100, 101, 1000, 12480]
_COVERAGES = [
    None,
    math.nan,
    -5.0,
    50.0,
    50.1,
    100.0,
    100.0,
    100.0,
    100.0,
    100.0,
    120.0,
]
_PERCENT_CHANGES = [None, math.nan, 0.0, 0.25, 0.35, -0.04, -2.45, 6.35, 1234.55, 10.0]
_VOLUMES = [None, 0, 400, 401, 2000, 2127, 5000, 5000, 3_000_000_000]


def awkward(seed: int) -> dict[str, list]:
    """Sample tables from small pools of edge-case values to get many ties, nulls and duplicates."""
    rng = random.Random(seed)
    choice = rng.choice
    point_ids = [
        "",
        "p1",
        "P1",
        "P1 ",
        "NA",
        "Ø",
        *(f"P{number}" for number in range(2, 26)),
    ]
    registered_ids = point_ids[:-3]
    link_ids = [2**40 + number for number in range(12)]

    def make_fetches(keys: Iterable[tuple], *value_pools: Sequence) -> list[tuple]:
        rows = [
            (*key, *map(choice, value_pools), fetched_at)
            for key in keys
            for fetched_at in rng.sample(
                _TIMESTAMPS, choice([0, 1, 1, 1, 1, 1, 2, 2, 4])
            )
        ]
        return rng.sample(rows, len(rows)) + rng.sample(rows, len(rows) // 10)

    index_types = [
        ("ALL", "month"),
        ("WEEKDAY", "month"),
        ("WEEKEND", "month"),
        ("ALL", "year_to_date"),
        ("all", "month"),
        (None, "month"),
        ("ALL", None),
    ]
    index_months = product(point_ids[1:], range(2018, 2024), (5, 6, 7, 8))
    return {
        "points": [
            point(
                order,
                point_id,
                choice(_TEXTS),
                choice(_ROAD_REFERENCES),
                choice(_TEXTS),
                choice([None, *link_ids]),
            )
            for order, point_id in zip(
                rng.sample(range(-20, 80), 100), registered_ids + registered_ids[::3]
            )
        ],
        "point_spans": [
            (point_id, choice([None, *_TIMESTAMPS])) for point_id in point_ids[3:]
        ],
        "routes": [
            (route_id, name, choice([None, b"", rng.randbytes(300)]))
            for route_id, name in enumerate(rng.sample(_ROUTE_NAMES, len(_ROUTE_NAMES)))
        ],
        "route_links": [
            (
                order,
                choice(link_ids[:10]),
                choice(range(-1, 8)),
                choice(_ROUTE_NAMES[:6]),
                length,
            )
            for order, length in enumerate(
                rng.choices([None, math.nan, 500, 2500, 1234567], k=24)
            )
        ],
        "monthly_traffic": make_fetches(
            product(point_ids[:4] + point_ids[6:], range(2017, 2024), range(1, 13)),
            _MDTS,
            _COVERAGES,
        ),
        "point_indices": make_fetches(
            (
                month_key + index_type
                for month_key, index_type in product(index_months, index_types)
            ),
            _PERCENT_CHANGES,
            _PERCENT_CHANGES,
            _VOLUMES,
            _VOLUMES,
        ),
        "watchlist": [(point_id, choice(_TEXTS[:4])) for point_id in point_ids[::2]],
        "point_pins": [(choice(point_ids),) for _ in range(20)],
        "traffic_extracts": _make_edge_case_extracts(rng, point_ids),
        "index_responses": _make_edge_case_responses(rng, point_ids, index_types),
    }


def _make_edge_case_extracts(rng: random.Random, point_ids: list[str]) -> list[tuple]:
    value_pools = {
        "point_id": point_ids[:8] + ["new"],
        "year": ["2022"] * 8 + ["2024", "NA", "2147483648", "2022.0"],
        "month": ["6", "7", "07", "8"] * 3 + ["0", "13", "jul", ""],
        "mdt": ["5", "-1", "0", "", "NA"] * 3 + ["+5", " 5", "1e3", "9" * 19],
        "coverage": ["100", "49.5", "-0.5", "", "NA"] * 3 + ["5.", ".5", "NaN"],
        "extra": ["x", ""],
    }
    lines = []
    for extract_id in range(12):
        header = rng.sample(list(value_pools), rng.choice([5, 6, 6, 6]))
        header += rng.choice([[], [], ["mdt"]])
        csv_rows = [header] + [
            [rng.choice(value_pools[name]) for name in header] for _ in range(30)
        ]
        csv_rows += [header, [], csv_rows[1], csv_rows[2][:-1], csv_rows[3] + ["1"]]
        numbered_rows = list(enumerate(csv_rows, start=1))[0 if extract_id else 1 :]
        timestamp = rng.choice(_TIMESTAMPS[-3:])
        lines += [
            (extract_id, line_no, timestamp, ",".join(fields))
            for line_no, fields in numbered_rows
        ]
    return lines


def _make_edge_case_responses(
    rng: random.Random, point_ids: list[str], index_types: list[tuple]
) -> list[tuple]:
    def make_entry() -> dict:
        day_type, period = rng.choice(index_types)
        fields = {
            "day_type": day_type,
            "period": period,
            "index_total": rng.choice([None, 1, 0.97]),
            "index_total_p": -3.0,
            "base_volume": rng.choice(_VOLUMES),
            "remark": [{}],
        }
        return {
            "month": rng.choice([6, 7]),
            **dict(rng.sample(list(fields.items()), 5)),
        }

    def make_random_body() -> str | None:
        valid_body = body(*(make_entry() for _ in range(rng.randrange(8))))
        invalid_bodies = [
            None,
            "",
            "<html>",
            valid_body[:-2],
            '{"errors":[]}',
            body(make_entry(), {"month": 13}),
        ]
        return valid_body if rng.random() < 0.7 else rng.choice(invalid_bodies)

    requests = list(product(point_ids[:10], (2022, 2024)))
    timestamps = [
        *_TIMESTAMPS[-2:],
        datetime(2023, 10, 1),
        datetime(2023, 10, 1, 23, 59, 59),
    ]
    rows = [
        (n, *rng.choice(requests), rng.choice(timestamps), make_random_body())
        for n in range(60)
    ]
    rows += [
        (n, point_ids[1], 2022, timestamps[-1], text)
        for n, text in enumerate(JSON_INJECTION_BODIES, 60)
    ]
    return rows + rows[::7]
