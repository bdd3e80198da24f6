"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.session import materialize


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, the least node it can reach, for every node with a link.

    ``links`` has two columns of node ids.  Every pass hangs each node's neighbours below the
    least of them, first for the larger neighbours, then for the smaller ones, until nothing
    changes; the passes needed grow with the logarithm of the longest chain.  Each pass is
    written under ``folder``.
    """
    a, b = links.columns
    ordered = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links, before, turn = materialize(ordered.distinct(), f"{folder}/links-0"), None, 0
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())
        before, turn = state, turn + 1
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(small.union(least.select("u", "m")).distinct(), f"{folder}/links-{turn}")
