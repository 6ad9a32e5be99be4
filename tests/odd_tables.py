"""Small synthetic test extracts with nulls, duplicates, whitespace padding and boundary values."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas

EXTRACT_SCHEMAS = {**schemas.BRONZE, "feed_lines": schemas.FEED_LINES}

IDS = [None, -1, 0, 2**62, *range(1, 13), 7, 7, 7]
CUSTOMER_NUMBERS = [
    None,
    "",
    "  ",
    " CN1",
    "cn2 ",
    "CN2",
    "É3",
    "é3",
    *(f"CN{n}" for n in range(1, 10)),
]
NAMES = [
    None,
    "",
    " ",
    " Ada",
    "Ada ",
    "Ada",
    "ada",
    "\tBo",
    "\u00a0Cy",
    '"Di"',
    "Ｚ",
    "😀",
]
PRODUCT_NUMBERS = [
    None,
    "",
    "p1 ",
    " P1",
    "GONE",
    "P1",
    "P1",
    "P1",
    "P2",
    "P2",
    "P3",
    "P3",
    "P4",
    "P5",
]
PRODUCT_KEYS = ["aa-bb-p1", "CC-DD-P1", "CC-DD-P2 ", "EE-FF-P3", "AA-BB-P4", "ZZ-ZZ-P5"]
DATES = [
    None,
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 1, 1),
    date(2024, 2, 29),
]
START_TIMESTAMPS = [
    None,
    datetime(2019, 1, 1),
    datetime(2022, 3, 1),
    datetime(2022, 3, 1, 23, 59, 59),
    datetime(2022, 3, 2),
    datetime(2023, 6, 15),
    datetime(2024, 3, 1),
]
INVALID_DATE_INTS = [
    None,
    0,
    -20230101,
    5489,
    9990101,
    202301011,
    20230230,
    20231301,
    21000229,
]
VALID_DATE_INTS = [
    20191231,
    20200229,
    20220301,
    20230131,
    20230201,
    20230302,
    20240131,
    20241231,
]
DATE_INTS = INVALID_DATE_INTS + VALID_DATE_INTS * 4

COLUMN_VALUES_BY_SCHEMA = {
    schemas.CUSTOMERS: (
        IDS,
        CUSTOMER_NUMBERS,
        NAMES,
        NAMES,
        [None, "M", "S", " m", "s ", "Married", "X"],
        [None, "F", "M", " f", "Female", ""],
        DATES,
    ),
    schemas.PRODUCTS: (
        [None, *range(1, 30)],
        [None, "AA", "AA-BB", *PRODUCT_KEYS],
        [
            None,
            "Tent",
            "Tent ",
            " Tent",
            "TENT",
            "Stove",
            "Mat",
            "Boot",
            "Kettle",
            "  ",
        ],
        [None, -5, 0, 99, 100, 500, 501, 1000, 1001],
        [None, "M ", "r", " S", "T", "X"],
        START_TIMESTAMPS,
        START_TIMESTAMPS,
    ),
    schemas.SALES: (
        [None, "", "so1", "SO1 ", *(f"SO{n}" for n in range(1, 25))],
        PRODUCT_NUMBERS,
        [*IDS, 404],
        DATE_INTS,
        DATE_INTS,
        [*DATE_INTS, 18991231, 19000101, 20500101, 20500102],
        [None, 0, -20, 20, 25, 5000, 2**31 - 1, -(2**31)],
        [None, 0, -2, 1, 1, 2, 2, 3],
        [None, 0, -10, 10, 10, 10, 45, 45, 700, 100_000],
    ),
    schemas.DEMOGRAPHICS: (
        [
            *CUSTOMER_NUMBERS,
            "NASCN1",
            "nasCN2",
            " NASCN3",
            "NASNASCN4",
            "NAS",
            "NASCN5 ",
        ],
        [None, date(1923, 12, 31), date(1924, 1, 1), date(2025, 1, 1), date(2025, 1, 2)]
        + [date(year, 12, 31) for year in (1975, 1976, 1986, 2005, 2006)],
        [None, "", "F", " male", "FEMALE ", "m", "other"],
    ),
    schemas.LOCATIONS: (
        [*CUSTOMER_NUMBERS, "CN-1", "C-N-2", "CN_3", "-", "cn-4"],
        [
            None,
            "",
            " ",
            "DE",
            " de",
            "US",
            "usa ",
            "Germany",
            "france",
            "Perú",
            "Peru\u0301",
        ],
    ),
    schemas.CATEGORIES: (
        [None, "AA_BB", "aa_bb ", "CC_DD", "EE_FF", "EE_FF"],
        [None, "Sleep", " Sleep", "Rides "],
        [None, "Mats", " Mats", "Sleds", "  "],
        [None, "Yes", " No", "no"],
    ),
}
ROW_COUNTS = dict(zip(schemas.BRONZE, (45, 40, 400, 25, 25, 7)))

# Malformed and boundary values substituted into CSV records, one field at a time.
CORRUPT_FIELD_VALUES = [
    *("", " ", " 5", "5 ", "+5", "-0", "007", "1.0", "1e3", "ten", "٣", "5\r", '"a,b"'),
    *(
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "x" * 51,
        "😀" * 50,
        "é" * 51,
    ),
    *(
        "2023-02-29",
        "2024-02-29",
        "01-02-2023",
        "2023-1-2",
        "0000-01-01",
        " 2023-01-02",
    ),
    *(
        "2023-01-02 24:00:00",
        "2023-01-02 10:60:00",
        "2023-01-02 03:04:05",
        "2023-01-02T03:04:05",
    ),
]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for the six typed tables, plus the same rows as CSV lines with corrupt records added."""
    rng = random.Random(seed)
    tables = {}
    for feed, column_values in COLUMN_VALUES_BY_SCHEMA.items():
        rows = [tuple(map(rng.choice, column_values)) for _ in range(ROW_COUNTS[feed])]
        tables[feed] = rows + rng.choices(rows, k=len(rows) // 5)
    lines = [
        line
        for feed, rows in tables.items()
        for line in _make_feed_lines(feed, rows, rng)
    ]
    return {
        **tables,
        "feed_lines": [*lines, ("elsewhere.csv", 2, "another_feed", "a,b")],
    }


def write_extracts(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each extract as a directory of two Parquet files. Omitted tables are written empty."""
    for name, schema in EXTRACT_SCHEMAS.items():
        rows = tables.get(name, [])
        for part in range(2):
            write_parquet(
                output_dir / f"{name}.parquet/part-{part}.parquet",
                rows[part::2],
                schema,
            )
    return str(output_dir)


def write_parquet(path: Path, rows: Sequence[tuple], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def _make_feed_lines(
    feed: str, rows: Sequence[tuple], rng: random.Random
) -> list[tuple]:
    header = ",".join(schemas.BRONZE[feed].names)
    records = [["" if value is None else str(value) for value in row] for row in rows]
    for corrupt_value in CORRUPT_FIELD_VALUES:
        for column_index in range(len(records[0])):
            record = list(rng.choice(records[: len(rows)]))
            record[column_index] = corrupt_value
            records.append(record)
    csv_lines = [",".join(record) for record in records] + [
        "",
        header,
        ",",
        "cut short",
    ]
    rng.shuffle(csv_lines)
    lines_by_file = {
        f"{feed}_0.csv": [
            f"{line}\r" for line in (f"\ufeff{header.upper()}", *csv_lines[::2])
        ],
        f"{feed}_1.csv": [header, *csv_lines[1::2]],
        f"{feed}_2.csv": [header],
    }
    return [
        (file_name, line_number, feed, line)
        for file_name, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, start=1)
    ]
