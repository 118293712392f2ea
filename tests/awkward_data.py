"""Small synthetic input tables with a high density of edge cases."""

import random
from datetime import timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from farelane.schemas import RAW_TRIPS_SCHEMA, TRIP_RECORD_SCHEMA, ZONE_LOOKUP_SCHEMA
from tests.records import day, moment, record

_DAYS = """
    2008-12-31 2022-12-31 2023-01-01 2023-01-08 2023-01-15 2023-01-22 2023-01-28 2023-01-29
    2023-02-01 2023-02-05 2023-02-25 2023-02-26 2023-02-28 2023-03-01 2023-03-12 2023-03-24
    2023-03-25 2023-03-31 2023-04-01
""".split()
# Times around midnight and around the session time zone's DST gap on 2023-03-12.
_TIMES = [
    "00:00",
    "01:55",
    "02:30",
    "03:00",
    "05:59:59.999999",
    "06:00",
    "12:00:00.25",
    "23:55",
]
_SECONDS = [-60, 0, 59.5, 60, 300, 300, 600, 900, 1500, 3900, 10800, 21600, 21600.5]
_MONTHS = ["2023-01", "2023-02", "2023-03"]

_TYPICAL_VALUES = {
    "VendorID": [1, 2, 2, None],
    "passenger_count": [1.0, 1.5, 2.0, 2.5],
    "trip_distance": [0.99, 1.0, 2.0, 9.99, 10.0],
    "PULocationID": [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 263],
    "DOLocationID": [1, 2, 2, 2, 3, 4, 6, 9],
    "payment_type": [1, 1, 1, 2, 2, 3, 4, 5, 6, 0, None],
    "fare_amount": [9.0, 10.0, 10.0, 10.5, 11.0],
    "tip_amount": [0.0, 2.0, 2.1, None],
    "total_amount": [9.5, 12.0, 12.0, 12.01, 20.0],
    "congestion_surcharge": [0.0, 2.5, None],
}
_EDGE_CASE_VALUES = {
    "tpep_pickup_datetime": [None],
    "tpep_dropoff_datetime": [None],
    "passenger_count": [None, nan, 0.5, 0.51, -1.0, 2147483646.5, 2147483648.0],
    "trip_distance": [None, nan, inf, 0.0, -0.0, 1e-5, 0.0005, 1e7, 1.5e16, 100.0],
    "RatecodeID": [None, nan, 0.5, 2.0, 4294967295.0],
    "store_and_fwd_flag": [None, "", "n", "Y", "é"],
    "PULocationID": [None, 0, 264, 4294967297],
    "DOLocationID": [None, -1, 265],
    "fare_amount": [None, nan, inf, 0.0, 25.0, 70.0, 900.0],
    "extra": [None, -0.0, 1.0],
    "tip_amount": [nan, -inf],
    "total_amount": [None, 0.0, -12.0, 500.0],
    "airport_fee": [None, 1.25],
}
_DUPLICATE_OVERRIDES = [
    {},
    {"total_amount": 9.0},
    {"total_amount": 30.0},
    {"total_amount": nan},
    {"total_amount": -12.0},
    {"total_amount": -6.0},
    {"RatecodeID": None, "tip_amount": 0.5},
    {"store_and_fwd_flag": "", "payment_type": 4},
    {"extra": -1.0, "tip_amount": 9.0},
    {"airport_fee": None},
]
_NUMERIC_STRINGS = [None, "", " ", " 2.5 ", "+3\t", "\x011", "1 ", "9" * 3000 + "x"]
_NUMERIC_STRINGS += (
    "1 -2.5 2. .5 1E1 1e-400 1e400 2147483647.4 2147483647.5 NaN -nan INF".split()
)
_NUMERIC_STRINGS += "-Infinity 0x10 3d $1 1,5 １２ 1_000 1e .".split()
_ZONES = [
    (-4, "Bronx", "Below zero", None),
    (1, "Queens", "Airfield", "Airfield"),
    (2, "Brooklyn", 'Quay, "Upper"\\', ""),
    (3, "Brooklyn", 'Quay, "Upper"\\', "Outer"),
    (4, "Manhattan", None, "Core"),
    (5, "Queens ", " Étang\nNord ", "NULL"),
    (6, "  ", "Blank", "Outer"),
    (7, "\t", "", "Outer"),
    (8, None, "Nameless", "Outer"),
    (263, "Unknown", None, None),
    (264, "Unknown", "Beyond", None),
]
_REVISIONS = [
    (1, 1, "Bronx", "Airfield", "Airfield", day("2023-02-01")),
    (2, 1, "EWR", None, None, day("2023-02-01")),
    (2, 1, "EWR", None, None, day("2023-02-01")),
    (3, 1, "Manhattan", "Earlier", None, day("2023-01-15")),
    (4, 4, "Manhattan", None, "Core", day("2023-01-01")),
    (5, 9, "Bronx", "New", "Outer", day("2023-03-12")),
    (6, 2, " ", "Blank", "Outer", day("2023-01-01")),
    (7, 3, "Bronx", "Undated", "Outer", None),
    (8, None, "Bronx", "No id", "Outer", day("2023-01-01")),
    (9, 4294967297, "Bronx", "Huge id", "Outer", day("2023-01-01")),
    (10, 7, "\t", "", "Core", day("2030-01-01")),
]
_CSV_LINES = [
    "LocationID,Borough,Zone,service_zone",
    None,
    "",
    "\r",
    "\r\r",
    "1,a,b,c\r",
    ",,,",
]
_CSV_LINES += [
    '"",a,b,',
    '" +2 ","a,""b""",NULL, c\\',
    '3,"a,b,c',
    '4,a"b,c,d',
    '5,"a" ,b,c',
]
_CSV_LINES += [
    "6,a,b",
    "7,a,b,c,d",
    "2147483648,a,b,c",
    "-2147483648,a,b,c",
    "1.0,a,b,c",
]
_CSV_LINES += [
    "\t8,a,b,c",
    " ,a,b,c",
    "９,a,b,c",
    '0000000000010,"' + 'long "" ' * 3000 + '",b,c',
]


def write_tables(folder: Path, empty: bool = False, seed: int = 7) -> str:
    """Write all input tables to `folder`, with schemas but no rows if `empty` is set."""
    for name, table in _generate_tables(random.Random(seed)).items():
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_tables(rng: random.Random) -> dict[str, pa.Table]:
    raw = [_generate_trip(rng, _DAYS) for _ in range(900)]
    raw += [_generate_duplicate(rng, raw) for _ in range(300)] + raw[:1] * 40
    raw += [
        record("2022-12-30 10:00", total_amount=total, PULocationID=4)
        for total in (nan, inf)
    ]
    raw += [
        record("2023-01-02 10:00", total_amount=nan, PULocationID=5, payment_type=0)
    ]
    delta = [
        _generate_trip(rng, [*_DAYS[-4:], "2023-03-27", "2023-04-02"])
        for _ in range(60)
    ]
    delta += [_generate_duplicate(rng, raw) for _ in range(60)]
    revision_columns = ["revision_id", *ZONE_LOOKUP_SCHEMA.names, "effective_date"]
    return {
        "trips_raw": pa.Table.from_pylist(raw, to_arrow_schema(RAW_TRIPS_SCHEMA)),
        "trips_delta": _to_drifted_table(delta),
        "trips_text": _to_string_table(rng, raw[:150]),
        "taxi_zone_lookup": pa.table(list(zip(*_ZONES)), ZONE_LOOKUP_SCHEMA.names),
        "zone_revisions": pa.table(list(zip(*_REVISIONS)), revision_columns),
        "zone_csv_lines": pa.table(
            {"line_no": range(5, 5 + len(_CSV_LINES)), "line_text": _CSV_LINES}
        ),
        "dashboard_requests": pa.Table.from_pylist(
            [_generate_request(rng, n) for n in range(120)]
        ),
        "trips_later": pa.Table.from_pylist(
            _generate_later_records(rng, raw + delta), to_arrow_schema(RAW_TRIPS_SCHEMA)
        ),
    }


def _generate_later_records(
    rng: random.Random, earlier_records: list[dict]
) -> list[dict]:
    records = [
        _generate_trip(rng, ["2023-04-02", "2023-05-31", "2023-06-01"])
        for _ in range(60)
    ]
    records += [_generate_duplicate(rng, earlier_records) for _ in range(60)]
    return [
        row | {"source_month": rng.choice(["2023-05", "2023-06"])} for row in records
    ]


def _generate_trip(rng: random.Random, days: list[str]) -> dict:
    overrides = {name: rng.choice(values) for name, values in _TYPICAL_VALUES.items()}
    overrides |= {
        name: rng.choice(values)
        for name, values in _EDGE_CASE_VALUES.items()
        if rng.random() < 0.04
    }
    pickup = f"{rng.choice(days)} {rng.choice(_TIMES)}"
    if pickup[:7] not in _MONTHS or rng.random() < 0.2:
        overrides["source_month"] = rng.choice(_MONTHS)
    return record(pickup, rng.choice(_SECONDS), **overrides)


def _generate_duplicate(rng: random.Random, records: list[dict]) -> dict:
    return (
        rng.choice(records)
        | rng.choice(_DUPLICATE_OVERRIDES)
        | {"source_month": rng.choice(_MONTHS)}
    )


def _to_drifted_table(records: list[dict]) -> pa.Table:
    table = pa.Table.from_pylist(records, to_arrow_schema(TRIP_RECORD_SCHEMA))
    columns = dict(zip(table.column_names, table.columns))
    for name in ("passenger_count", "RatecodeID"):
        columns[name] = pa.array(columns[name].to_pandas().round().astype("Int64"))
    columns["payment_type"] = columns["payment_type"].cast(pa.int32())
    columns["Airport_fee"] = columns.pop("airport_fee")
    return pa.table(columns)


def _to_string_table(rng: random.Random, records: list[dict]) -> pa.Table:
    table = pa.Table.from_pylist(records, to_arrow_schema(TRIP_RECORD_SCHEMA))
    columns = {
        "record_id": range(len(records)),
        **dict(zip(table.column_names, table.columns)),
    }
    for name in table.column_names[3:]:
        columns[name] = rng.choices(_NUMERIC_STRINGS, k=len(records))
    return pa.table(columns)


def _generate_request(rng: random.Random, request_id: int) -> dict:
    def sample_or_none(choices: list) -> list | None:
        return rng.choice([None, rng.choices(choices, k=rng.randrange(5))])

    days = [None, None, None, day("1999-01-01"), day("2031-01-01"), *map(day, _DAYS)]
    return {
        "request_id": request_id,
        "requested_at": moment("2023-04-02 09:00") + timedelta(minutes=request_id),
        "start_date": rng.choice(days),
        "end_date": rng.choice(days),
        "boroughs": sample_or_none(
            [None, "Queens", "Queens ", "queens", "Brooklyn", "Manhattan", "\t"]
        ),
        "payment_methods": sample_or_none(
            [None, "Cash", "cash", "Credit Card", "Voided Trip", "Other"]
        ),
    }
