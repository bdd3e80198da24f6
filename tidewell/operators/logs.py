"""Access-log operators: request paths, client addresses, hit counts, lookups and top-k.

Every operator is a projection, a filter and at most one aggregation, so Spark runs it as a
scan, a partial count on each task, one shuffle of the partial counts and a final count.
A hot path or client therefore costs one row per task in the shuffle, not one per hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.text import first_token, is_blank, strip_white_space

# Request grammars.  Strict: a double quote, GET or POST in upper case, one space, a target
# without spaces, one space and HTTP.  Lenient: the target runs to the nearest " HTTP" and
# may hold spaces (any character but a line feed).
STRICT_REQUEST = '"(?:GET|POST) ([^ ]+) HTTP'
LENIENT_REQUEST = '"(?:GET|POST) ([^\\n]*?) HTTP'

LOOKUP_MODES = ("regex", "contains", "exact")


def _drop_prefix(c, prefix: str | None):
    if not prefix:
        return c
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 2**31 - 1)).otherwise(c)


def extract_paths(
    lines: DataFrame,
    origin: str | None = None,
    allow_spaces: bool = False,
    line_col: str = "value",
) -> DataFrame:
    """One ``path`` row per log line that requests a file with GET or POST.

    Lines are stripped of surrounding white space; the target of the first matching
    request is kept exactly, minus a leading literal ``origin``; blank targets are dropped.
    """
    pattern = LENIENT_REQUEST if allow_spaces else STRICT_REQUEST
    target = F.regexp_extract(strip_white_space(line_col), pattern, 1)
    path = _drop_prefix(target, origin)
    return lines.select(path.alias("path")).where(~is_blank("path"))


def strip_origin(df: DataFrame, origin: str, col: str = "path") -> DataFrame:
    """Remove a leading literal ``origin`` once and drop values left blank."""
    return df.withColumn(col, _drop_prefix(F.col(col), origin)).where(~is_blank(col))


def extract_clients(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """The first non-white-space token of every non-blank line, as ``client``."""
    stripped = strip_white_space(line_col)
    return (
        lines.select(stripped.alias("_line"))
        .where(F.col("_line") != "")
        .select(first_token("_line").alias("client"))
    )


def count_by(df: DataFrame, key: str) -> DataFrame:
    """``(key, hits)``: the number of rows per distinct key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("hits"))


def hits_by_path(
    lines: DataFrame, origin: str | None = None, allow_spaces: bool = False
) -> DataFrame:
    """``(path, hits)``: requests per file."""
    return count_by(extract_paths(lines, origin, allow_spaces), "path")


def hits_by_client(lines: DataFrame) -> DataFrame:
    """``(client, hits)``: lines per client, whatever the method."""
    return count_by(extract_clients(lines), "client")


def lookup(counts: DataFrame, key: str, pattern: str, mode: str = "regex") -> DataFrame:
    """Rows whose ``key`` matches ``pattern``.

    ``regex`` is an unanchored regular-expression search, ``contains`` a literal substring
    test and ``exact`` plain equality.  The filter sits on the grouping key, so Catalyst
    applies it before the aggregation.
    """
    c = F.col(key)
    if mode == "regex":
        cond = c.rlike(pattern)
    elif mode == "contains":
        cond = c.contains(pattern)
    elif mode == "exact":
        cond = c == F.lit(pattern)
    else:
        raise ValueError(f"mode must be one of {LOOKUP_MODES}, not {mode!r}")
    return counts.where(cond)


def top_k(counts: DataFrame, key: str, k: int = 1) -> DataFrame:
    """The ``k`` keys with most hits; ties go to the smaller key in code-point order."""
    return counts.orderBy(F.desc("hits"), F.asc(key)).limit(k)


def count_matches(lines: DataFrame, regex: str, line_col: str = "value") -> DataFrame:
    """Distributed grep: ``(match, hits)`` over every non-overlapping match, most frequent first."""
    found = F.explode(F.regexp_extract_all(F.col(line_col), F.lit(regex), 0))
    return (
        lines.select(found.alias("match"))
        .groupBy("match")
        .agg(F.count(F.lit(1)).alias("hits"))
        .orderBy(F.desc("hits"), F.asc("match"))
    )


# A partial count: optional sign and ASCII digits only.
_COUNT = "^[+-]?[0-9]+$"


def merge_counts(pair_lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Sum ``key<TAB>count`` records written by earlier jobs into ``(key, hits)``.

    A record is used only when the stripped line has exactly two tab-separated fields, a
    non-empty key and a count that is an optional sign and ASCII digits within 64 bits.
    Malformed records are skipped rather than failing the job.  A total beyond 64 bits is null.
    """
    fields = F.split(strip_white_space(line_col), "\t", -1)
    count_text = strip_white_space(F.element_at(fields, 2))
    parsed = pair_lines.select(
        F.size(fields).alias("_n"),
        F.element_at(fields, 1).alias("key"),
        count_text.alias("_count"),
    )
    valid = parsed.where(
        (F.col("_n") == 2) & (F.col("key") != "") & F.col("_count").rlike(_COUNT)
    ).select("key", F.expr("try_cast(_count as bigint)").alias("_value"))
    return (
        valid.where(F.col("_value").isNotNull())
        .groupBy("key")
        .agg(F.expr("try_cast(sum(cast(_value as decimal(38,0))) as bigint)").alias("hits"))
    )


def write_counts(counts: DataFrame, key: str, path: str, value: str = "hits") -> None:
    """Write ``key<TAB>count`` text lines sorted by key in code-point order.

    The sort is a range-partitioned sort, so the output files are in key order too.
    """
    line = F.concat(F.col(key), F.lit("\t"), F.col(value).cast("string")).alias("value")
    counts.orderBy(key).select(line).write.mode("overwrite").text(path)
