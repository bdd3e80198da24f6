"""Mixing sources to target weights by Pareto order sampling.

Each source has a target number of words.  Where the target exceeds the source's own size,
every document is taken whole as often as it fits (certain copies).  What is left is sampled:
a document has a chance p of being taken, which grows with the number of binary digits of its
size, so that substantial texts are preferred without long ones crowding out the others.  It
gets a random number u from its id and the rank ``odds(u) / odds(p)``, and the documents of
least rank are taken until the target is met.  The sample's size is thus fixed, and every run
takes the same documents.

The cut is found from word totals of rank intervals, so no task sorts a whole source; and it
is one number per source, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.session import materialize, run_folder
from tidewell.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
RANK_INTERVALS = 4096


def word_count() -> Column:
    """Number of words in ``text``; 0 if it is null."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """``target`` words of each source, from distinct ``source`` and their ``source_size``.

    Sources in code-point order, null last, get the weights in turn and share the total of all
    sizes.  No target exceeds ``most`` times its source's size; the excess goes to the others
    by weight.  The window over all sources sees one row per source.
    """
    cycle = F.array(*map(F.lit, weights))
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weighed = ranked.withColumn("weight", F.element_at(cycle, (F.col("place") - 1) % len(weights) + 1).cast("double"))
    capped = weighed.withColumn("cap", F.col("source_size") * float(most))
    # Sources reach their caps in the order of cap per weight; what the earlier ones leave is shared by the rest.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = capped.withColumn("level", level)
    common = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least("cap", F.coalesce(common, F.lit(0.0)) * F.col("weight")).alias("target"))


def _preference(size: Column) -> Column:
    """How much more likely a document is taken than one without words, as a whole number."""
    return F.length(F.bin(size))


def _rank(scale: Column, size: Column, seed: int) -> Column:
    """Pareto rank of a document as a number from 0 to 1; the cut lies near one half."""
    u = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    chance = F.least(F.lit(1.0), scale * _preference(size))
    drawn = u * (1 - chance)
    return drawn / (drawn + (1 - u) * chance)


def _chance_scales(wanted: DataFrame) -> DataFrame:
    """``of`` and ``scale``: chances ``least(1, scale * preference)`` take the ``wanted`` words on average.

    ``wanted`` has a row per document with ``of``, ``size`` and ``wanted``.  The most preferred
    documents are certain as long as their chance would exceed 1; the others share the rest.
    """
    groups = wanted.groupBy("of", _preference(F.col("size")).alias("preference")).agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    order = Window.partitionBy("of").orderBy(F.desc("preference"))
    certain = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum(F.col("preference") * F.col("words")).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    scaled = groups.withColumn("scale", F.try_divide(F.col("wanted") - certain, others.cast("double")))
    return scaled.filter("scale * preference <= 1 + 1e-9").groupBy("of").agg(F.max_by("scale", "preference").alias("scale"))


def sampling_plan(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Per source: ``whole`` copies of every document, the ``share`` to sample, the ``scale`` of chances and the ``cut`` rank.

    ``docs`` has ``doc_id``, ``source`` and ``size`` in words.
    """
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("whole", F.floor(copies + 1e-9)).withColumn("share", F.greatest(copies - F.col("whole"), F.lit(0.0)))
    wanted = plan.filter("share > 0").select(F.col("source").alias("of"), (F.col("share") * F.col("source_size")).alias("wanted"))
    open_docs = docs.join(wanted, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "of", "size", "wanted")
    scales = _chance_scales(open_docs).withColumnRenamed("of", "scale_of")
    ranked = (
        open_docs.join(scales, F.col("of").eqNullSafe(F.col("scale_of")))
        .select("doc_id", "of", "size", "wanted", "scale", _rank(F.col("scale"), F.col("size"), seed).alias("rank"))
        .withColumn("interval", F.floor(F.col("rank") * RANK_INTERVALS))
    )
    totals = ranked.groupBy("of", "interval").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    upto = F.sum("words").over(Window.partitionBy("of").orderBy("interval"))
    crossing = (
        totals.withColumn("before", upto - F.col("words"))
        .filter((F.col("before") < F.col("wanted")) & (F.col("before") + F.col("words") >= F.col("wanted")))
        .select(F.col("of").alias("cut_of"), F.col("interval").alias("cut_interval"), "before")
    )
    edge = ranked.join(crossing, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("interval") == F.col("cut_interval")))
    running = F.sum("size").over(Window.partitionBy("of").orderBy("rank", "doc_id"))
    near = F.col("before") + running - F.col("size") / 2 <= F.col("wanted")  # the last document is taken if that comes nearer
    cuts = edge.withColumn("near", near).groupBy("of").agg(
        F.coalesce(F.max(F.when(F.col("near"), F.col("rank"))), F.min("cut_interval") / RANK_INTERVALS).alias("cut"), F.first("scale").alias("scale")
    )
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """All of ``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` words.

    Needs ``doc_id``, ``source`` and ``text``; other columns pass, except that the new names
    replace any of the same name.  Null texts have size 0; null sources are one source; repeated rows share one
    decision.  No document is taken more than ``most`` times.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "source-mix")
    sized = materialize(docs.select("doc_id", "source", word_count().alias("size")), f"{folder}/sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    plan = materialize(sampling_plan(sized, materialize(targets, f"{folder}/targets"), seed), f"{folder}/plan")
    plan = plan.select(*(F.col(c).alias(f"_mix_{c}") for c in plan.columns))
    copies = F.col("_mix_whole") + F.when(F.col("_mix_share") > 0, (_rank(F.col("_mix_scale"), F.col("size"), seed) <= F.col("_mix_cut")).cast("long")).otherwise(0)
    # Words are counted below the join, so that Spark does it once and not in every expression above.
    mixed = docs.withColumn("size", word_count()).join(plan, F.col("source").eqNullSafe(F.col("_mix_source")), "left").withColumns(
        {"source_size": F.col("_mix_source_size"), "target": F.col("_mix_target"), "copies": F.coalesce(copies, F.lit(0))}
    )
    return mixed.withColumn("taken", F.col("size") * F.col("copies")).drop(*plan.columns)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    mixed = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
