"""Line deduplication with a log-template tree.

Lines are parsed by a tree of fixed depth: number of tokens, then the leading tokens, tokens
with digits being variable fields.  Where the lines of one leaf agree in most positions, the
other positions are variable fields too and the lines share one template; otherwise the leaf
is split further, and what no split brings together is its own template.  Lines whose template recurs across many documents are
dropped everywhere but in their first place.

Copies of a document do not make its lines recur: templates are counted per family of copies.
A family is known by the least common lines of its documents, so a header or licence that
unrelated documents share does not make them one family.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.components import connected_components
from tidewell.session import materialize, run_folder
from tidewell.sources.tables import read_table

MIN_DOCUMENTS = 10
LEADING_TOKENS = 3
CONSTANT_SHARE = 0.7
FIELD = "<*>"
END_TOKENS = 6
EDITED_SHARE = 0.1
SIGNATURE_LINES = 3


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a token: its place, its body with digit fields masked, and its leaf."""
    placed = docs.filter("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    plain = F.trim(F.translate("line", "\t\r\f\u000b", "    "))
    masked = F.when(plain.rlike("[0-9]"), F.regexp_replace(plain, r"[^ ]*[0-9][^ ]*", FIELD)).otherwise(plain)
    return (
        placed.select("doc_id", "line_no", masked.alias("body"))
        .filter(F.col("body") != "")
        .withColumn("leaf", F.xxhash64(F.size(F.split("body", " ")), F.substring_index("body", " ", LEADING_TOKENS)))
    )


def _families(lines: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and ``family``, which copies of a document share, also where a few lines were edited.

    A line is as common as the more common one of its two ends, since an edit spares one of
    them; a short line has no ends, and short lines of one document alone are taken for edits
    where they hold less than a tenth of its text.  Of its least common lines a document takes
    up to three; documents linked by such lines are a family.
    """
    long = F.size(F.split("body", " ")) >= 2 * END_TOKENS
    ends = F.array(F.xxhash64(F.lit(1), F.substring_index("body", " ", END_TOKENS)), F.xxhash64(F.lit(2), F.substring_index("body", " ", -END_TOKENS)))
    keys = lines.select("doc_id", F.xxhash64("body").alias("line"), F.when(long, 0).otherwise(F.length("body")).alias("short"), F.length("body").alias("size"), F.explode(F.when(long, ends).otherwise(F.array(F.xxhash64("body")))).alias("key"))
    shared = keys.select("doc_id", "key").distinct().groupBy("key").agg(F.count("*").alias("docs")).filter("docs > 1")
    ranked = (
        keys.join(shared, "key", "left").withColumn("docs", F.coalesce("docs", F.lit(1)))
        .groupBy("doc_id", "line").agg(F.max(F.struct("docs", "key")).alias("top"), F.first("short").alias("short"), F.first("size").alias("size"))
        .select("doc_id", "short", "size", "top.docs", "top.key")
    )
    edit = (F.col("docs") == 1) & (F.col("short") > 0)
    least = F.struct(F.floor(F.log2("docs")).alias("rank"), "key", "docs")
    found = ranked.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.when(~edit, least))).alias("lines"), F.array_sort(F.collect_set(F.when(edit, least))).alias("edits"),
        (F.sum(F.when(edit, F.col("size")).otherwise(0)) < EDITED_SHARE * F.sum("size")).alias("few"),
    )
    chosen = F.slice(F.when(F.col("few"), F.col("lines")).otherwise(F.array_sort(F.concat("edits", "lines"))), 1, SIGNATURE_LINES)
    signed = found.select("doc_id", chosen.alias("chosen")).select("doc_id", F.col("chosen")[0]["key"].alias("key"), F.filter("chosen", lambda x: x["docs"] < 2 * F.col("chosen")[0]["docs"]).alias("chosen"))
    signed = materialize(signed.select("doc_id", "key", F.when(F.col("chosen")[0]["docs"] > 1, F.col("chosen.key")).alias("links")), f"{folder}/signed")
    groups = connected_components(signed.select("key", F.explode("links").alias("other")), folder)
    return signed.join(groups, signed["key"] == groups["node"], "left").select("doc_id", F.coalesce("component", "key").alias("family"))


def _templates(bodies: DataFrame, min_documents: int, folder: str) -> DataFrame:
    """``leaf``, ``body`` and ``part`` of the lines that share a template with variable fields.

    Lines that agree in most positions, yet not in all, have a template.  The others are split
    at the position with the fewest different tokens, two of them frequent, and vote again in
    each part, until no part can hold a second template.
    """
    parts, found, turn = bodies.filter(F.size(F.split("body", " ")) > LEADING_TOKENS + 1).withColumn("part", F.col("leaf")), None, 0
    while True:
        large = parts.groupBy("part").agg(F.sum("families").alias("all"), F.count("*").alias("bodies")).filter((F.col("all") >= min_documents) & (F.col("bodies") > 1))
        parts = materialize(parts.join(large, "part", "left_semi"), f"{folder}/parts-{turn}")
        if parts.isEmpty():
            return parts.select("leaf", "body", "part") if found is None else found
        votes = (
            parts.select("part", "families", F.posexplode(F.split("body", " ")).alias("at", "token"))
            .groupBy("part", "at", "token").agg(F.sum("families").alias("votes"))
            .groupBy("part", "at").agg(
                F.max_by("token", F.struct("votes", "token")).alias("token"), F.max("votes").alias("most"), F.sum("votes").alias("all"),
                F.count("*").alias("tokens"), F.count_if(F.col("votes") >= min_documents).alias("frequent"),
            )
        )
        constant = F.when(2 * F.col("most") > F.col("all"), F.col("token"))
        shapes = votes.groupBy("part").agg(
            F.array_sort(F.collect_list(F.struct("at", constant.alias("token")))).alias("fields"), F.count(constant).alias("constants"),
            F.min(F.when(F.col("frequent") > 1, F.struct("tokens", "at"))).alias("split"),
        )
        agree = (F.col("constants") >= CONSTANT_SHARE * F.size("fields")) & (F.col("constants") > LEADING_TOKENS) & (F.col("constants") < F.size("fields"))
        fits = F.forall(F.zip_with(F.split("body", " "), "fields.token", lambda token, field: field.isNull() | (token == field)), lambda same: same)
        judged = parts.join(shapes, "part").select("leaf", "body", "families", "part", (agree & fits).alias("fits"), F.get(F.split("body", " "), F.col("split.at")).alias("token"))
        judged = materialize(judged, f"{folder}/judged-{turn}")
        fitting = judged.filter("fits").select("leaf", "body", "part")
        found = fitting if found is None else found.union(fitting)
        parts = judged.filter("not fits and token is not null").select("leaf", "body", "families", F.xxhash64("part", "token").alias("part"))
        turn += 1


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id`` and ``dropped``, the numbers (from 0) of the lines to drop, where there are any."""
    folder = run_folder(docs.sparkSession, "line-templates")
    lines = materialize(_lines(docs), f"{folder}/lines")
    busy = lines.groupBy("leaf").count().filter(F.col("count") >= min_documents)  # no template recurs elsewhere
    lines = materialize(lines.join(busy, "leaf", "left_semi").join(_families(lines, folder), "doc_id"), f"{folder}/busy")
    bodies = lines.groupBy("leaf", "body").agg(F.count_distinct("family").alias("families"))
    template = F.when(F.col("part").isNotNull(), F.xxhash64("part")).otherwise(F.xxhash64("leaf", "body"))
    known = materialize(lines.join(_templates(bodies, min_documents, folder), ["leaf", "body"], "left").select("doc_id", "line_no", "family", template.alias("template")), f"{folder}/known")
    recurring = (
        known.groupBy("template", "family").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
        .groupBy("template").agg(F.count("*").alias("families"), F.min("first").alias("first"))
        .filter(F.col("families") >= min_documents)
    )
    return known.join(recurring, "template").filter(F.struct("doc_id", "line_no") > F.col("first")).groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with the recurring lines taken out of ``text``, and ``n_lines`` and ``n_dropped``.

    The first occurrence of a template, by ``doc_id`` and place, stays.  Blank lines stay.  A
    null text stays null with no lines.  Rows with the same ``doc_id`` count as one document, and
    rows without one stay as they are.
    """
    names = {c: f"_own_{c}" for c in ("dropped",) if c in docs.columns}
    found = recurring_lines(docs, min_documents)
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("dropped", i)), "\n")
    cleaned = docs.withColumnsRenamed(names).join(found, "doc_id", "left").withColumns(
        {
            "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)),
            "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")),
            "text": F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept),
        }
    )
    return cleaned.drop("dropped").withColumnsRenamed({b: a for a, b in names.items()}).select(*docs.columns, "n_lines", "n_dropped")


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its recurring lines dropped, and how many there were."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
