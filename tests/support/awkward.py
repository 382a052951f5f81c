"""Generate a small dataset in which nearly every row is an edge case.

All values, including the corrupted lines, are synthetic. They are sampled from short lists, so
nulls, ties, duplicate keys and duplicate rows occur together far more often than in real data.
"""

import csv
import datetime as dt
import io
import json
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pedalpulse.sources.tables import TABLES, table_path

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "NULL",
        "null",
        "\\N",
        "back\\slash\\",
        "#hash",
        "tab\tstop",
    ),
    *(
        "a,b",
        '"',
        '""',
        'say "hi", go',
        "won't say",
        "Allée",
        "Alle\u0301e",
        "🚲",
        "\uff5e",
    ),
]
LINE_BREAKS = ["two\nlines", "carriage\rreturn", "both\r\nends", "\n"]
FILE_IDS = [3, 4, 70, 71, 5_000_000_000]

_TERMINALS = [None, -9, 0, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 99, 2**63 - 1]
_NAMES = [
    None,
    "",
    "Pier",
    "Pier",
    "pier",
    "Pier ",
    "Mill, Old",
    '"Depot"',
    "Allée",
    "🚲",
]
_DAYS = [
    "8/29/2014",
    "8/30/2014",
    *["8/31/2014"] * 4,
    "08/31/2014",
    "9/1/2014",
    "09/03/2014",
]
_TIMES_OF_DAY = ["0:00", "00:00", "8:05", "08:05", "8:06", "17:30", "23:59"]
_BAD_TIMES = [
    *(
        None,
        "",
        "n/a",
        "8/31/2014",
        " 8/31/2014 8:05",
        "8/31/2014 8:05 ",
        "8/31/2014 8:05:00",
    ),
    *(
        "2/30/2014 1:00",
        "8/31/2014 24:00",
        "8/31/2014 8:60",
        "8/31/14 8:05",
        "13/1/2014 8:05",
    ),
]
_TEMPERATURES = [
    "100",
    "100",
    "100.0",
    "1e2",
    " +100 ",
    "101",
    "-3",
    ".5",
    "NaN",
    "1e999",
    "100d",
]
_DOOR_VALUES = ["open", "open", "close", "close", "Open"]
_BAD_MICROS = [
    None,
    "",
    "-1",
    "1.5E15",
    "1" * 18,
    " 1475960400000000",
    "2016-10-08T21:00:00Z",
]
_ACTIONS = [
    "open",
    "open",
    "close",
    "close",
    "Close",
    "OPEN",
    "close ",
    "jam",
    "öffnen",
    "",
    None,
]

STATIONS = [
    (1, "Pier", 37.8, -122.4, 15, "San Francisco", "8/6/2013"),
    (2, "Mill, Old", 37.79, -122.39, 0, "San Francisco", "08/06/2013"),
    (2, "Mill, Old", 37.79, -122.39, 0, "San Francisco", "08/06/2013"),
    (3, '"Depot"', 37.7, -122.3, 11, "San Francisco", "2/30/2013"),
    (3, "Pier", 37.3, -121.9, 19, "San Jose", "2013-11-05"),
    (4, "Allée", math.nan, -122.9, None, "san francisco", None),
    (4, "Allée", math.nan, -122.9, None, "san francisco", None),
    (5, "", 0.0, 0.0, -1, "", ""),
    (6, None, 37.4, math.inf, 2**31 - 1, None, "tbd"),
    (7, "🚲", 37.33, -121.89, 2**31 - 1, "San Jose", "8/6/2013"),
    (7, "🚲", 37.33, -121.89, 2**31 - 1, "San Jose", "08/6/2013"),
    (8, "Alle\u0301e", 37.34, -121.88, 7, "San Jose", "1/1/2014"),
    (-9, "\uff5e", -33.9, 151.2, 3, "San Jose", "1/1/2014"),
    (50, "Unused", None, 3e10, 3, "Nowhere", "1/1/2014"),
    (2**63 - 1, "Last", 37.81, -122.41, 5, "San Francisco", "1/1/2014"),
    (None, "Pier", 37.8, -122.4, 15, "San Francisco", "8/6/2013"),
    (None,) * 7,
]


def generate_tables(seed=0, size=1500):
    """Return generated rows for every table, keyed by table name."""
    choice = random.Random(seed).choice

    def generate_with_duplicates(make_row):
        rows = [make_row() for _ in range(size)]
        return rows + [choice(rows) for _ in range(size // 5)]

    def add_file_ids(rows):
        return [(*row, choice(FILE_IDS)) for row in rows]

    def maybe_replace(value, edge_cases):
        return choice([value] * 7 + [choice(edge_cases)])

    def make_trip():
        start, end = (
            maybe_replace(f"{choice(_DAYS)} {choice(_TIMES_OF_DAY)}", _BAD_TIMES)
            for _ in "se"
        )
        return (
            maybe_replace(choice(range(size // 2)), [None]),
            maybe_replace(
                choice(range(1, 1200)), [None, 0, -5, 600, 86400, 2**31 - 1, -(2**31)]
            ),
            *(start, choice(_NAMES), choice(_TERMINALS)),
            *(end, choice(_NAMES), choice(_TERMINALS)),
            maybe_replace(choice(range(12)), [None]),
            maybe_replace(choice(["Subscriber", "Customer"]), [None, "", "customer"]),
            choice(["00501", "won't say", *EDGE_CASE_STRINGS]),
        )

    def make_reading():
        sensor_type = maybe_replace(
            choice(["door", "temp"]), [None, "", "Door", "door ", "humidity"]
        )
        value = choice(_DOOR_VALUES if sensor_type == "door" else _TEMPERATURES)
        micros = (
            1475960400000000
            + choice(range(40)) * 2_500_000
            + choice([0, 0, 999, 1000, 4 * 10**9])
        )
        return (
            maybe_replace(choice(range(60)), [None]),
            maybe_replace(choice([1, 1, 1, 2, 3, 4]), [None]),
            sensor_type,
            maybe_replace(str(micros), [*_BAD_MICROS, "0", "1475960400000", "9" * 17]),
            maybe_replace(
                "String" if sensor_type == "door" else "Double",
                [None, "string", "String"],
            ),
            maybe_replace(value, EDGE_CASE_STRINGS + LINE_BREAKS),
        )

    def make_action():
        micros = (
            1475798400 * 10**6
            + choice(range(40)) * 60 * 10**6
            + choice([0, 0, -1, 500_000])
        )
        event_micros = maybe_replace(micros, [None, 0, -(10**6)])
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
        return (
            None
            if event_micros is None
            else epoch + dt.timedelta(microseconds=event_micros)
        ), choice(_ACTIONS)

    def make_json_line(event_time, action):
        tz = dt.timezone(dt.timedelta(hours=choice([0, 2, -7])))
        time_variants = (
            [event_time.astimezone(tz).isoformat(), int(event_time.timestamp())]
            if event_time
            else [None]
        )
        fields = {
            "time": maybe_replace(choice(time_variants), ["soon", "17", 1.5, {}]),
            "action": action,
        }
        nested = {"unit": {"time": 0, "action": "ping"}} | dict(
            reversed(fields.items())
        )
        line = json.dumps(choice([fields, nested]), ensure_ascii=choice([True, False]))
        return maybe_replace(
            line,
            ["", "17", "null", "{}", line[:-1], f"[{line}]", f"{line} x", line * 2],
        )

    def make_csv_line(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            None if value in LINE_BREAKS else value for value in row
        )
        line = buffer.getvalue().rstrip("\r\n")
        truncated = line[: choice(range(len(line)))]
        corrupted_lines = [
            truncated,
            f"{line},extra",
            f"x{line}",
            f'{line}"',
            f"{line},",
        ]
        return maybe_replace(line, ["", "1,Bob,23", *corrupted_lines])

    def build_archive(lines, header=None):
        files = {file_id: [] if header is None else [header] for file_id in FILE_IDS}
        for line in lines:
            files[choice(FILE_IDS)].append(line)
        return [
            (file_id, *line)
            for file_id, file_lines in files.items()
            for line in enumerate(file_lines, 1)
        ]

    def make_person():
        age = choice([None, 0, -1, 23, 999])
        height = choice([None, math.nan, 0.0, 171.5])
        return (
            choice(range(-20, 200)),
            choice([*EDGE_CASE_STRINGS, *LINE_BREAKS, "UNKNOWN"]),
            age,
            height,
        )

    def make_token():
        product = choice(range(9))
        return (
            choice(EDGE_CASE_STRINGS),
            product,
            choice([0.1, 0.25, 1.0, math.nan if product == 0 else 0.0]),
        )

    return {
        "stations": STATIONS,
        "trips": add_file_ids(generate_with_duplicates(make_trip)),
        "actions": add_file_ids(generate_with_duplicates(make_action)),
        "sensor_readings": add_file_ids(
            [*generate_with_duplicates(make_reading), (None,) * 6]
        ),
        "people": generate_with_duplicates(make_person),
        "tokens": generate_with_duplicates(make_token),
        "station_lines": build_archive(
            map(make_csv_line, STATIONS * 2), "1,Header,1,1,1,Town,1/1/2014"
        ),
        "trip_lines": build_archive(
            map(make_csv_line, generate_with_duplicates(make_trip)),
            "Trip,Seconds,and so on",
        ),
        "action_lines": build_archive(
            make_json_line(*row) for row in generate_with_duplicates(make_action)
        ),
        "sensor_lines": build_archive(
            map(make_csv_line, generate_with_duplicates(make_reading))
        ),
    }


def write_table(path, name, rows):
    """Write ``rows`` as one Parquet file with the schema of the table ``name``."""
    schema = to_arrow_schema(TABLES[name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, rows_by_table):
    """Write every table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in TABLES:
        write_table(table_path(str(data_dir), name), name, rows_by_table.get(name, []))
    return str(data_dir)
