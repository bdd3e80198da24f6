"""Small hand-built inputs with known answers: logs, windows, the interval join, late rows."""

import datetime as dt
import os

import pytest

from tidewell.operators import logs, windows

# Made-up log lines for the test, with a blank line and a junk line.
LOG = [
    '10.0.0.1 - - [28/Apr/2024:10:00:00 +0000] "GET /a.js HTTP/1.1" 200 10',
    '10.0.0.1 - - [28/Apr/2024:10:00:01 +0000] "POST http://www.example.org/a.js HTTP/1.1" 404 -',
    '110.0.0.1 - - [28/Apr/2024:10:00:02 +0000] "GET /a.js?v=2 HTTP/1.1" 200 10',
    '10.0.0.2 - - [28/Apr/2024:10:00:03 +0000] "HEAD /a.js HTTP/1.1" 200 -',
    '10.0.0.2 - - [28/Apr/2024:10:00:04 +0000] "GET /my file.pdf HTTP/1.1" 200 99',
    '10.0.0.3 - - [28/Apr/2024:10:00:05 +0000] "GET /my file.pdf HTTP/1.1" 200 99',
    '10.0.0.3 - - [28/Apr/2024:10:00:06 +0000] "GET http://www.example.org HTTP/1.1" 200 5',
    "",
    "garbage",
]
ORIGIN = "http://www.example.org"


@pytest.fixture()
def log_lines(spark):
    return spark.createDataFrame([(v,) for v in LOG], "value string")


def _pairs(df, key):
    return {r[key]: r["hits"] for r in df.collect()}


def test_log_operators(spark, log_lines, scratch):
    assert _pairs(logs.hits_by_path(log_lines, ORIGIN), "path") == {"/a.js": 2, "/a.js?v=2": 1}
    assert _pairs(logs.hits_by_client(log_lines), "client") == {
        "10.0.0.1": 2, "10.0.0.2": 2, "10.0.0.3": 2, "110.0.0.1": 1, "garbage": 1,
    }
    lenient = logs.hits_by_path(log_lines, ORIGIN, allow_spaces=True)
    assert [tuple(r) for r in logs.top_k(lenient, "path", 1).collect()] == [("/a.js", 2)]
    grep = logs.count_matches(log_lines, "\\.[a-z]{2,3} ").collect()
    assert [tuple(r) for r in grep] == [(".js ", 3), (".pdf ", 2), (".org ", 1)]
    clients = logs.hits_by_client(log_lines)
    assert logs.lookup(clients, "client", "10.0.0.1", "regex").count() == 2
    assert logs.lookup(clients, "client", "10.0.0.1", "contains").count() == 2
    assert logs.lookup(clients, "client", "10.0.0.1", "exact").count() == 1
    with pytest.raises(ValueError):
        logs.lookup(clients, "client", "x", "fuzzy")
    pairs = spark.createDataFrame([(v,) for v in ["a\t2", "a\t3", "b\tx", "c", "d\t1\t1", " e \t +4 "]], "value string")
    assert _pairs(logs.merge_counts(pairs), "key") == {"a": 5, "e ": 4}
    out = os.path.join(scratch, "lines")
    logs.write_counts(logs.merge_counts(pairs), "key", out)
    assert [r.value for r in spark.read.text(out).collect()] == ["a\t5", "e \t4"]


# Made-up readings for the test: two sensors, a microsecond past a window edge, a null value.
READINGS = """timestamp,sensor_id,temperature
2024-04-28T10:00:00,101,20.0
2024-04-28T10:00:30,101,22.0
2024-04-28T10:00:40,102,25.5
2024-04-28T10:00:40.000001,102,26.5
2024-04-28T10:01:00,101,30.0
2024-04-28T10:01:05,103,
"""
STATUSES = """timestamp,sensor_id,status
2024-04-28T10:00:00Z,101,OK
2024-04-28T10:00:10Z,102,ALERTE
2024-04-28T10:01:00Z,101,ALERTE
"""


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def _batch_readings(spark, scratch):
    _write(os.path.join(scratch, "readings"), "r.csv", READINGS)
    schema = "timestamp timestamp, sensor_id string, temperature float"
    return spark.read.schema(schema).option("header", True).csv(os.path.join(scratch, "readings"))


def _at(h, m, s=0):
    return dt.datetime(2024, 4, 28, h, m, s)


def test_windows_on_a_table(spark, scratch):
    df = _batch_readings(spark, scratch)
    tumbling = {(r.window_start, r.sensor_id): r.avg_temperature for r in windows.tumbling_avg(df).collect()}
    assert tumbling == {
        (_at(10, 0), "101"): 21.0, (_at(10, 0), "102"): 26.0,
        (_at(10, 1), "101"): 30.0, (_at(10, 1), "103"): None,
    }
    sliding = windows.sliding_avg(df).collect()
    assert len(sliding) == 14
    s101 = sorted((r.window_start, r.avg_temperature) for r in sliding if r.sensor_id == "101")
    assert [v for _, v in s101] == [20.0, 21.0, 24.0, 24.0, 26.0, 30.0]
    counts = {(r.window_start, r.sensor_id): (r.event_count, r.max_temperature) for r in windows.window_count_max(df).collect()}
    assert counts == {
        (_at(10, 0, 0), "101"): (1, 20.0), (_at(10, 0, 30), "101"): (1, 22.0),
        (_at(10, 0, 30), "102"): (2, 26.5), (_at(10, 1, 0), "101"): (1, 30.0),
        (_at(10, 1, 0), "103"): (1, None),
    }


def test_half_away_rounding_is_exact(spark):
    df = spark.createDataFrame(
        [(_at(1, 0), "a", 0.01), (_at(1, 0), "a", 0.02), (_at(1, 0), "b", -0.01), (_at(1, 0), "b", -0.02)],
        "timestamp timestamp, sensor_id string, temperature float",
    )
    got = {r.sensor_id: r.avg_temperature for r in windows.tumbling_avg(df).collect()}
    assert got == {"a": 0.02, "b": -0.02}
