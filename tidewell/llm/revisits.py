"""Not-modified captures of a web archive, resolved to the response that they stand for.

A crawler that asks for a page again and hears "not modified" stores a revisit record without
a body.  Its content is that of the latest earlier full response of the same page.  The join is
as-of by canonical address and time; the validators of both records must agree, and headers
that a not-modified answer may update replace the stored ones.

The history of a page is cut into hours.  Within an hour records are matched by a window, and
each hour gets the last response of the hours before, so one page with a large part of all
captures is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header fields that a 304 answer may update in a stored response.
UPDATABLE = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """Address without scheme, user, ``www``, default port, fragment and final slash; host in lower case, query sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://([^/?#]*@)?(www\d*\.)?", ""), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    pairs = F.transform(F.map_entries(headers), lambda x: F.struct(F.lower(x["key"]).alias("key"), x["value"].alias("value")))
    # Of two fields that differ in case only, the last one counts.
    return F.aggregate(pairs, F.create_map().cast("map<string,string>"), lambda m, x: F.map_concat(F.map_filter(m, lambda k, _: k != x["key"]), F.map_from_entries(F.array(x))))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every record with ``resolution``, ``response_id``, merged ``headers`` and the ``body``.

    ``records`` has ``record_id`` (unique), ``url``, ``captured_at``, ``kind`` ("response" or
    "revisit"), ``headers`` and ``body``; only these are read.  ``resolution`` is

    * "response" for full responses, which stay as they are;
    * "resolved" for a revisit with an earlier response and no validator against it;
    * "changed" if an ``etag`` or, failing that, ``last-modified`` differs between the two;
    * "missing" without an earlier response, address or time.

    Only resolved revisits get a body.  A response at the same instant counts as earlier; of
    several at one instant the largest ``record_id`` counts.
    """
    records = records.select("record_id", "url", "captured_at", "kind", _lower_keys("headers").alias("headers"), "body")
    full = F.col("kind") == "response"
    slim = records.select("record_id", canonical_url(F.col("url")).alias("page"), "captured_at", full.alias("full"), F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified"))
    slim = slim.filter("page is not null and captured_at is not null").withColumn("hour", F.date_trunc("hour", "captured_at"))
    response = F.when(F.col("full"), F.struct("captured_at", "record_id", "etag", "modified"))
    hours = slim.groupBy("page", "hour").agg(F.max(response).alias("last"))
    before = F.last("last", ignorenulls=True).over(Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    within = F.last(response, ignorenulls=True).over(Window.partitionBy("page", "hour").orderBy("captured_at", F.col("full").desc(), "record_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = slim.withColumn("within", within).filter(~F.col("full")).join(hours.select("page", "hour", before.alias("before")), ["page", "hour"]).withColumn("source", F.coalesce("within", "before"))
    both = lambda name: F.col(name).isNotNull() & F.col(f"source.{name}").isNotNull()
    weak = lambda tag: F.regexp_replace(tag, "^W/", "")
    same = F.when(both("etag"), weak(F.col("etag")) == weak(F.col("source.etag"))).when(both("modified"), F.col("modified") == F.col("source.modified")).otherwise(True)
    matches = found.filter(F.col("source").isNotNull()).select("record_id", F.col("source.record_id").alias("response_id"), same.alias("same"))
    joined = records.join(matches, "record_id", "left")
    stored = records.filter(full).select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), F.col("body").alias("stored_body"))
    answers = joined.filter(~full | F.col("kind").isNull()).join(stored, "response_id", "left")
    resolution = F.when(F.col("response_id").isNull(), "missing").when(F.col("same"), "resolved").otherwise("changed")
    resolved = resolution == "resolved"
    updates = F.map_filter("headers", lambda k, _: k.isin(UPDATABLE))
    merged = F.map_concat(F.map_filter("stored", lambda k, _: ~F.array_contains(F.map_keys(updates), k)), updates)
    answers = answers.select(
        "record_id", "url", "captured_at", resolution.alias("resolution"), "response_id",
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"), F.when(resolved, F.col("stored_body")).alias("body"),
    )
    return records.filter(full).select("record_id", "url", "captured_at", F.lit("response").alias("resolution"), F.col("record_id").alias("response_id"), "headers", "body").union(answers)
