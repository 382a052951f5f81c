"""Tests for parsing lines into records and classifying malformed lines.

All input lines, including the corrupted ones, are synthetic.
"""

import csv
import datetime as dt
import io
import json
import random

import pytest
from pyspark.sql.types import StringType

from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.schemas import ACTION, STATION, record
from pedalpulse.sources.action_records import parse_actions
from pedalpulse.sources.csv_records import SENSOR_CSV, STATION_CSV, CsvLayout, parse_csv
from pedalpulse.sources.lines import read_lines
from pedalpulse.sources.quarantine import get_valid_records
from tests.support.compare import assert_rows, collect_rows
from tests.support.feeds import deliver_lines
from tests.support.plans import get_physical_plan, settings


def make_lines_df(spark, lines):
    return create_local_dataframe(spark, [(line,) for line in lines], "line string")


def test_classifies_malformed_station_lines(spark):
    expected = {
        "1,Pier,37.8,-122.4,15,Town,8/6/2013": None,
        ",,,,,,": None,
        '"1","a,""b""","","","","",""': None,
        "1,Pier": "wrong_field_count",
        "   ": "wrong_field_count",
        "1,Pier,37.8,-122.4,15,Town,8/6/2013,": "wrong_field_count",
        '1,Pier,37.8,-122.4,15,Town,"8/6/2013': "bad_quoting",
        '1,"Pier" 2,37.8,-122.4,15,Town,8/6/2013': "bad_quoting",
        '1,Pier "2",37.8,-122.4,15,Town,8/6/2013': "bad_quoting",
        "S-1,Pier,north,-122.4,15,Town,8/6/2013": "bad_id",
        "9223372036854775808,Pier,37.8,-122.4,15,Town,8/6/2013": "bad_id",
        "1,Pier,NaN,-122.4,15,Town,8/6/2013": "bad_lat",
        "1,Pier,37.8,-122.4,2147483648,Town,8/6/2013": "bad_dockcount",
        "1,Pier,37.8,-122.4,15,Town,2/30/2013": "bad_installation",
    }
    parsed_df = parse_csv(make_lines_df(spark, expected), STATION_CSV)
    assert_rows(parsed_df.select("line", "problem"), expected.items())


def test_sensor_line_requires_timestamp_and_correct_field_count(spark):
    expected = {
        "1,Bob,23": "wrong_field_count",
        "1,2,door,,String,open": "bad_ev_ts",
        ",,,0,,": None,
    }
    parsed_df = parse_csv(make_lines_df(spark, expected), SENSOR_CSV)
    assert_rows(parsed_df.select("line", "problem"), expected.items())


@pytest.mark.parametrize("separator", [",", ";", "|", "\t", "^"])
def test_python_csv_writer_output_round_trips(spark, separator):
    rng = random.Random(4)
    alphabet = [*'""",,;|\t^  \\#ab\'', "é", "🚲", "\0", "\ufeff", "\uffff", "\u2028"]
    rows = [
        tuple(
            "".join(rng.choices(alphabet, k=rng.randrange(5))) or None for _ in range(3)
        )
        for _ in range(3_000)
    ]
    rows.append(("x" * 200_000, '"' * 200_000, None))
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(rows)
    layout = CsvLayout(
        record(a=StringType(), b=StringType(), c=StringType()), header=False
    )
    parsed_df = parse_csv(
        make_lines_df(spark, buffer.getvalue().split("\r\n")[:-1]), layout, separator
    )
    assert_rows(get_valid_records(parsed_df, layout.record), rows)


def test_filters_do_not_duplicate_csv_parsing(spark):
    stations_df = get_valid_records(
        parse_csv(make_lines_df(spark, ["x"]).repartition(2), STATION_CSV), STATION
    )
    assert (
        get_physical_plan(stations_df.where("lat > 0 AND lon < 0")).count("from_csv")
        == 1
    )


def test_parses_valid_action_records(spark):
    event_time = dt.datetime(1970, 1, 1, 0, 0, 1)
    expected = {
        '{"time":1,"action":"open"}': (event_time, "open"),
        ' { "action" : "\\u00f6 \\"x\\"" , "time" : 1 } ': (event_time, 'ö "x"'),
        '{"time":"1970-01-01T02:00:01.25+02:00"}': (
            event_time.replace(microsecond=250000),
            None,
        ),
        '{"time":-1,"action":null}': (dt.datetime(1969, 12, 31, 23, 59, 59), None),
        '{"unit":{"action":"ping","time":5},"time":1,"action":7}': (event_time, "7"),
    }
    assert_rows(
        get_valid_records(parse_actions(make_lines_df(spark, expected)), ACTION),
        expected.values(),
    )


def test_classifies_malformed_action_lines(spark):
    non_object_lines = [
        *(
            "reset",
            "17",
            "null",
            '"text"',
            " ",
            '[{"time":1}]',
            '{"time":1',
            "{'time':1}",
        ),
        *(
            '{"time":1} x',
            '{"time":1}}',
            '{"time":1}]',
            '{"time":1}{"time":2}',
            '{"time":1,}',
        ),
        *(
            '{"time":1},{"time":2}',
            '{"time":1},{"time":2}]',
            '{"time":1},',
            '{"time":1,"x":NaN}',
        ),
        *('{"time":1},null] junk', '{"time":1},{"action":""}]'),
    ]
    bad_time_lines = [
        *(
            "{}",
            '{"time":null}',
            '{"time":"1"}',
            '{"time":1.0}',
            '{"time":true}',
            '{"Time":1}',
        ),
        *(
            '{"time":"2016-10-07T12:00:00"}',
            '{"unit":{"time":1}}',
            '{"time":9223372036854775807}',
        ),
    ]
    expected = dict.fromkeys(non_object_lines, "not_an_object") | dict.fromkeys(
        bad_time_lines, "bad_time"
    )
    assert_rows(
        parse_actions(make_lines_df(spark, expected)).select("line", "problem"),
        expected.items(),
    )


def test_fuzzed_action_line_classification_matches_python_json(spark):
    def classify_with_python(line):
        try:
            value = json.loads(line)
        except ValueError:
            return "not_an_object"
        if not isinstance(value, dict):
            return "not_an_object"
        return None if type(value.get("time")) is int else "bad_time"

    rng = random.Random(8)
    fuzzed_lines = set()
    while len(fuzzed_lines) < 20_000:
        chars = list('{"unit":{"a":[1,null],"a":2},"time":14,"action":"a\\"b"}')
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(chars) + 1)
            chars[offset : offset + rng.randrange(3)] = rng.choice(
                [*'{}[]",:\\ 0-.et', ""]
            )
        fuzzed_lines.add("".join(chars))
    fuzzed_lines |= {'{"time":{"a":1,"a":2}}', '{"time":1e999999999}'}
    parsed_df = parse_actions(make_lines_df(spark, fuzzed_lines))
    assert_rows(
        parsed_df.select("line", "problem"),
        [(line, classify_with_python(line)) for line in fuzzed_lines],
    )


def test_oversized_malformed_lines_are_rejected(spark):
    fragments = (",", '"",', "[", '{"a":')
    repeat_counts = (20_478, 20_479, 20_480, 100_000)
    oversized_df = make_lines_df(
        spark, [fragment * count for fragment in fragments for count in repeat_counts]
    )
    for parsed_df in (parse_csv(oversized_df, SENSOR_CSV), parse_actions(oversized_df)):
        assert all(problem for (problem,) in collect_rows(parsed_df.select("problem")))


@pytest.mark.parametrize("header", [True, False])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_read_lines_preserves_content_and_order_across_partitions(
    spark, tmp_path, header, end
):
    first_lines = [
        "head",
        *(f' {n},"a ""b"", c\\",# ' for n in range(300)),
        "head",
        "#last",
    ]
    second_lines = ["other head", "NULL"]
    deliver_lines(tmp_path / "z-9.csv", *first_lines[:9], "", *first_lines[9:], end=end)
    deliver_lines(tmp_path / "later" / "a-10.csv", *second_lines, end=end)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(tmp_path), header=header)
        assert lines_df.rdd.getNumPartitions() > 4
        ordered_lines = [
            line for (line,) in collect_rows(lines_df.orderBy("arrival").select("line"))
        ]
    assert ordered_lines == first_lines[header:] + second_lines[header:]
