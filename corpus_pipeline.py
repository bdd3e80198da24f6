"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept, written as Parquet in between, so
that a lost executor costs a stage at most a few tasks.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.decontamination import find_leaks
from tidewell.llm.line_templates import drop_recurring_lines
from tidewell.llm.quality_rules import drop_rejected, log_ratios, trusted_documents
from tidewell.llm.sketch_join import near_duplicates
from tidewell.llm.source_mix import mix_sources
from tidewell.session import materialize, run_folder
from tidewell.sources.tables import read_table


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the count rules or read unlike the trusted ones."""
    return drop_rejected(docs, log_ratios(docs, trusted_documents(read_table(spark, sf_dir, "labels"))))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop recurring lines, and documents that consist of nothing else."""
    cleaned = drop_recurring_lines(docs).filter("n_dropped = 0 or text rlike '[^ \\t\\r\\n]'")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document, by id, of each group of near copies, and one row of each id.

    Rows without an id can't be told apart from each other by one; they stay as they are.
    """
    groups = near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("_first"))
    firsts = docs.filter("doc_id is not null").join(groups, "doc_id").filter("doc_id = _first")
    numbered = firsts.withColumn("_row", F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")))
    return numbered.filter("_row = 1").select(*docs.columns).union(docs.filter("doc_id is null"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents to train on, with the number of ``copies`` that meets the source weights."""
    return mix_sources(docs).filter("copies > 0")


STAGES = [
    ("quality rules", reject_poor_documents),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("mixing sources", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
