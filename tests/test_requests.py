"""Visits and traffic from log lines equal plain Python over the same lines."""

import os
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tidewell.operators import requests
from tidewell.plans import logs

HEAD = re.compile(r"(\S+) \S+ \S+ \[(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\]")
TAIL = re.compile(r' "(.*?)" ([0-9]{3}) ([0-9]+|-)( .*)?\Z', re.S)

# Made-up lines around what counts as a request.
ODD_LINES = [
    'a - - [29/Feb/2024:23:59:59 +0000] "GET / HTTP/1.1" 200 5',
    'a - - [29/Feb/2023:23:59:59 +0000] "GET / HTTP/1.1" 200 5',
    'a - - [31/Apr/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 5',
    'a - - [01/Apr/2024:24:00:00 +0000] "GET / HTTP/1.1" 200 5',
    'a - - [01/Apr/2024:10:00:60 +0000] "GET / HTTP/1.1" 200 5',
    'a - - [01/Anf/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 5',
    'a - - [01/Apr/2024:00:10:00 +0530] "GET / HTTP/1.1" 404 -',
    'a - - [31/Mar/2024:23:59:00 -0930] "say "hi" 200 7" 500 12 "-" "x"',
    'a - - [01/Apr/2024:10:00:00 +0000] "" 200 99999999999999999',
    'a - - [01/Apr/2024:10:00:00 +0000] "GET /" 2000 5',
    'a - - [01/Apr/2024:10:00:00 +0000] "GET /" 200 5x',
    'a - - [01/Apr/2024:10:00:00 +0000]cut',
    'a  - - [01/Apr/2024:10:00:00 +0000] "GET /" 200 5',
    'a - [01/Apr/2024:10:00:00 +0000] "GET /" 200 5',
    '\t b\u2003- - [01/Apr/2024:10:00:00 +0000] "GET /" 200 5',
    '\u3000b - - [01/Apr/2024:10:00:00 +0000] "GET /\n" 200 5\r\n',
    "", " ", None,
]


def parse(line):
    line = (line or "").strip()
    head = HEAD.match(line)
    if not head:
        return None
    try:
        time = datetime.strptime(head[2], "%d/%b/%Y:%H:%M:%S %z").astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None
    tail = TAIL.match(line, head.end())
    return head[1], time, tail and int(tail[2]), tail and int(tail[3].replace("-", "0"))


def visits(lines):
    times, found = defaultdict(list), []
    for client, time, _, _ in filter(None, map(parse, lines)):
        times[client].append(time)
    for client, of_client in times.items():
        of_client.sort()
        start, last, count = of_client[0], of_client[0], 0
        for time in of_client:
            if time - last > timedelta(seconds=1800):
                found.append((client, start, last, count))
                start, count = time, 0
            last, count = time, count + 1
        found.append((client, start, last, count))
    return sorted(found)


def traffic(lines):
    hours = defaultdict(list)
    for client, time, status, size in filter(None, map(parse, lines)):
        if status is not None:
            hours[time.replace(minute=0, second=0)].append((client, status, size))
    return sorted((h, len(r), len({c for c, _, _ in r}), sum(s >= 400 for _, s, _ in r), sum(b for _, _, b in r)) for h, r in hours.items())


@pytest.fixture(scope="module", params=["odd lines", "odd", "sf0.01"])
def lines(request, spark, data_root):
    if request.param == "odd lines":
        return spark.createDataFrame([(line,) for line in ODD_LINES], "value string")
    return spark.read.parquet(os.path.join(data_root, request.param, "access_lines.parquet"))


def test_visits(lines):
    found = requests.client_visits(requests.request_times(lines)).collect()
    assert sorted(map(tuple, found)) == visits([r.value for r in lines.collect()])


def test_traffic_and_unreadable_lines(lines):
    parsed = requests.parse_requests(lines)
    values = [r.value for r in lines.collect()]
    report = requests.hourly_traffic(parsed).collect()
    assert sorted(map(tuple, report)) == traffic(values)
    assert sum(r.requests for r in report) + parsed.where("time is null").count() == len(values)


def test_visits_cross_slices_and_midnight(spark):
    start = datetime(2024, 4, 22, 23, 0)
    rows = [("x", start + timedelta(minutes=30 * k)) for k in range(40)] + [("x", start + timedelta(minutes=30 * 40, seconds=1)), ("y", start)]
    found = requests.client_visits(spark.createDataFrame(rows, "client string, time timestamp")).collect()
    assert sorted(map(tuple, found)) == [("x", start, start + timedelta(minutes=30 * 39), 40), ("x", rows[40][1], rows[40][1], 1), ("y", start, start, 1)]


def test_one_visit_over_many_slices(spark):
    busy = spark.range(200_000).selectExpr("'x' client", "timestamp_seconds(id * 7) time")
    assert [r.requests for r in requests.client_visits(busy).collect()] == [200_000]


def test_rejected_lines_are_written_where_asked(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    report = logs.hourly_traffic_report(spark, folder, f"{scratch}/rejected")
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert rejected.columns == ["value"]
    assert report.groupBy().sum("requests").first()[0] + rejected.count() == spark.read.parquet(f"{folder}/access_lines.parquet").count()


def test_moves_between_pages(spark):
    start = datetime(2024, 4, 22, 23, 59, 30)
    at = lambda seconds: start + timedelta(seconds=seconds)
    rows = [
        ("x", at(0), "/b"), ("x", at(0), "/a"), ("x", at(0), "/a"),  # one second: by path, repeats once
        ("x", at(1800), "/c"), ("x", at(3601), "/a"),  # the first just near enough, the second too late
        ("y", at(40), "/a"), ("y", at(50), "/a"), ("y", at(60), "/b"), ("y", at(9000), "/c"),
    ]
    found = requests.path_transitions(spark.createDataFrame(rows, "client string, time timestamp, path string")).collect()
    assert sorted(map(tuple, found)) == [("/a", "/b", 2, 1.0), ("/b", "/c", 1, 1.0)]
