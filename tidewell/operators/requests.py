"""Requests of a web server log: times, visits, moves between pages and traffic.

A log line reads ``client - - [22/Apr/2024:13:05:09 +0000] "GET / HTTP/1.1" 200 1234``, with any
text behind.  Lines are stripped of surrounding white space before they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.text import WHITE_SPACE, strip_white_space
from tidewell.operators.logs import STRICT_REQUEST, strip_origin

VISIT_GAP = 1800
SLICE = 3600

_WORD = f"[^{WHITE_SPACE}]+"
_STAMP = r"[0-3][0-9]/[A-Z][a-z]{2}/[0-9]{4}:[0-2][0-9]:[0-5][0-9]:[0-5][0-9] [+-][0-2][0-9][0-5][0-9]"
_HEAD = rf"^{_WORD} {_WORD} {_WORD} \[({_STAMP})\]"
# The request ends at the first quote that a status, a size and the end or a space follow.
_TAIL = r' "(?s:.*?)" ([0-9]{3} (?:[0-9]+|-))(?: (?s:.*))?$'


def log_time(stamp: Column | str) -> Column:
    """The instant of a time like ``22/Apr/2024:13:05:09 +0000``; null if there is no such time."""
    return F.try_to_timestamp(stamp, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def _timed_lines(lines: DataFrame, line_col: str) -> DataFrame:
    line = lines.select(strip_white_space(line_col).alias("line"))
    timed = line.select(F.substring_index("line", " ", 1).alias("client"), log_time(F.regexp_extract("line", _HEAD, 1)).alias("time"), "line")
    return timed.where(F.col("time").isNotNull())


def request_times(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``client`` and ``time`` of every line that begins with a client, two words and a real time."""
    return _timed_lines(lines, line_col).select("client", "time")


def page_views(lines: DataFrame, origin: str | None = None, line_col: str = "value") -> DataFrame:
    """``client``, ``time`` and ``path`` of every line with a real time that requests a file with GET or POST.

    A leading literal ``origin`` is taken off the path.
    """
    viewed = _timed_lines(lines, line_col).select("client", "time", F.regexp_extract("line", STRICT_REQUEST, 1).alias("path"))
    return strip_origin(viewed, origin)


def parse_requests(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``lines`` with ``client``, ``time``, ``status`` and ``size``; all are null where a line is unreadable.

    ``size`` is a decimal, as logs may claim more than 64 bits; ``-`` is 0.
    """
    line = strip_white_space(line_col)
    # One match gives what follows the request; client and time have fixed places before it.
    answered = lines.withColumn("_answer", F.regexp_extract(line, _HEAD + _TAIL, 2))
    stamp = F.substring(F.substring_index(F.substring_index(line, " ", 5), "[", -1), 1, 26)
    timed = answered.withColumn("time", F.when(F.col("_answer") != "", log_time(stamp)))
    readable = lambda value: F.when(F.col("time").isNotNull(), value)
    size = F.substring_index("_answer", " ", -1)
    return timed.withColumns({
        "client": readable(F.substring_index(line, " ", 1)),
        "status": readable(F.substring("_answer", 1, 3).try_cast("int")),
        "size": readable(F.when(size == "-", F.lit(0)).otherwise(size.try_cast("decimal(38,0)"))),
    }).drop("_answer")


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """``hour``, ``requests``, ``clients``, ``errors`` and ``bytes`` of the readable rows of ``parse_requests``.

    Rows are first summed by hour and client, so that a busy hour or client is spread over
    all tasks and no task holds the set of an hour's clients.
    """
    by_client = (
        requests.where(F.col("time").isNotNull())
        .groupBy(F.date_trunc("hour", "time").alias("hour"), "client")
        .agg(F.count("*").alias("requests"), F.count_if(F.col("status") >= 400).alias("errors"), F.sum("size").alias("bytes"))
    )
    return by_client.groupBy("hour").agg(
        F.sum("requests").alias("requests"), F.count("*").alias("clients"), F.sum("errors").alias("errors"), F.sum("bytes").try_cast("long").alias("bytes")
    )


def _joined_spans(spans: DataFrame, parts: list[str], gap: int) -> DataFrame:
    """Join spans of one client that begin at most ``gap`` seconds after the one before ended, within ``parts``."""
    in_order = Window.partitionBy(*parts).orderBy("start")
    apart = F.coalesce(F.unix_seconds("start") - F.unix_seconds(F.lag("end").over(in_order)) > gap, F.lit(True))
    numbered = spans.withColumn("new", apart.cast("int")).withColumn("visit", F.sum("new").over(in_order))
    return numbered.groupBy(*parts, "visit").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("requests").alias("requests")).drop("visit")


def client_visits(requests: DataFrame, gap: int = VISIT_GAP, slice_seconds: int = SLICE) -> DataFrame:
    """``client``, ``visit_start``, ``visit_end`` and ``requests`` of visits parted by more than ``gap`` seconds.

    ``requests`` has ``client`` and ``time``.  Visits are built within slices of time first, so
    that one client's requests are spread over many tasks, and then joined across the slices; by
    then a client has a few rows for each slice, however many requests it sends.
    """
    moments = requests.groupBy("client", F.col("time").alias("start")).agg(F.count("*").alias("requests")).withColumn("end", F.col("start"))
    sliced = moments.withColumn("slice", F.floor(F.unix_seconds("start") / slice_seconds))
    visits = _joined_spans(_joined_spans(sliced, ["client", "slice"], gap), ["client"], gap)
    return visits.select("client", F.col("start").alias("visit_start"), F.col("end").alias("visit_end"), "requests")


def path_transitions(views: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """``from_path``, ``to_path``, ``moves`` and ``share``: how often one page is viewed right after another.

    ``views`` has ``client``, ``time`` and ``path``; repeated rows count once, and views of the
    same second are taken in the order of their paths.  Two successive views of a client are a
    move if their paths differ and at most ``gap`` seconds lie between them.  ``share`` is the
    part of all moves from ``from_path``.

    Views are ordered within slices of time, so that one busy client is spread over many tasks.
    The last view of a slice is copied to the next one, where a move across the edge can end.
    """
    width = max(gap, SLICE)
    sliced = views.select("client", "time", "path").distinct().withColumn("slice", F.floor(F.unix_seconds("time") / width))
    last = sliced.groupBy("client", "slice").agg(F.max(F.struct("time", "path")).alias("last"))
    carried = last.select("client", "last.time", "last.path", (F.col("slice") + 1).alias("slice"))
    before = F.lag(F.struct("time", "path")).over(Window.partitionBy("client", "slice").orderBy("time", "path"))
    steps = sliced.union(carried).withColumn("before", before)
    near = F.unix_seconds("time") - F.unix_seconds("before.time") <= gap
    moves = steps.where(near & (F.col("path") != F.col("before.path"))).groupBy(F.col("before.path").alias("from_path"), F.col("path").alias("to_path")).agg(F.count("*").alias("moves"))
    totals = moves.groupBy("from_path").agg(F.sum("moves").alias("all_moves"))
    return moves.join(totals, "from_path").select("from_path", "to_path", "moves", (F.col("moves") / F.col("all_moves")).alias("share"))
