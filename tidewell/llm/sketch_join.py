"""Near-duplicate documents by a Jaccard join over parity sketches.

A document is a set of word shingles.  Each shingle flips one bit of a wide sketch, so the
Hamming distance of two sketches is at most the number of shingles that only one document has.
Similar documents differ in few shingles for their size; cut into more parts than that, their
sketches agree in a whole part.  Documents are joined on equal parts within bands of similar
size, and every candidate pair is verified on the full shingle sets.

Documents with equal sets are one node of the join.  Within a group of equal parts each node
is first compared with one hub only; further pairs are compared only between nodes that are
not connected yet, so a large group of near copies costs about one comparison per document.
Near copies share most of their parts; so each node carries a few of its part keys, and of the
further pairs, one with common keys among them meets only at the least.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.anchors import bit_table, in_table
from tidewell.llm.components import connected_components
from tidewell.llm.words import chunks, distinct, mix, range_hashes, split_words
from tidewell.session import materialize, run_folder
from tidewell.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
BAND_RATIO = 1.5
MOST_PARTS = 64
HUB_ROUNDS = 2
CARRIED_KEYS = 4
SKETCH_WORDS = 4
SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, as (text, hash) in order; A-Z count as a-z.

    A text of fewer than ``size`` words has its whole word sequence as one shingle; a text
    without words has none.
    """
    words = split_words(texts)
    hashes = words.hashes(lower=True)
    at, counts = words.windows(size), words.counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    owner = np.concatenate([words.text_of_word()[at], short])
    shingles = np.concatenate([range_hashes(hashes, at, at + size), range_hashes(hashes, words.first[:-1][short], words.first[1:][short])])
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return owner[new], shingles[new]


def _bands(percent: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Least set size of each band, and (parts, parts in use, spare parts) of its sketches.

    Two linked sets, the smaller one of n shingles, differ in at most n * (1 - s) / s of them,
    s being the least similarity.  Small bands use that many parts, one more, and some spare.  In larger
    bands a part holds the shingles of which a linked pair differs in about one, and the first 64
    parts are used: the chance that a linked pair agrees in none of them is below 1e-10.
    """
    starts, layouts = [1], []
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_RATIO)))
        differing = (starts[-1] - 1) * (100 - percent) // percent
        spare = 1 + differing // 8
        parts = differing + 1 + spare
        layouts.append((parts, parts, spare) if parts <= MOST_PARTS else (max(MOST_PARTS, differing), MOST_PARTS, MOST_PARTS))
    return np.array(starts), layouts


def _part_keys(owner: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of each sketch part to join on; equal keys mean equal parts of one band.

    A text joins the sketches of its own band, and of the band below if a set there can be
    similar enough.  Parts with fewer than two shingles tell little and are spared; a text that
    would spare too many also joins on its first shingles in hash order, of which two linked
    sets share one.
    """
    starts, layouts = _bands(percent)
    band = np.searchsorted(starts, sizes, side="right") - 1
    found = []
    for lower in (0, 1):
        joins = (sizes > 0) & (band >= lower)
        if lower:
            joins &= sizes * percent <= 100 * (starts[np.maximum(band, 0)] - 1)
        layout = np.array(layouts, dtype=np.int64)[np.maximum(band - lower, 0)]
        joins &= layout[:, 0] > 2  # else only equal sets are linked
        mine = joins[owner]
        text, shingle = owner[mine], shingles[mine]
        part = ((shingle >> np.uint64(32)) * layout[text, 0].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        used = part < layout[text, 1]
        text, shingle, part = text[used], shingle[used], part[used]
        place = text * MOST_PARTS + part  # in order: shingles are sorted within a text
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)])
        if not len(first):
            continue
        flips = np.bitwise_xor.reduceat(mix(shingle), first)
        full = np.diff(np.append(first, len(place))) >= 2
        text, part = text[first][full], part[first][full]
        label = ((band[text] - lower) * MOST_PARTS + part).astype(np.uint64)
        found.append((text, mix(flips[full] + mix(label))))
        spared = layout[:, 1] - np.bincount(text, minlength=len(sizes))
        thin = joins & (spared > layout[:, 2])
        begin = np.searchsorted(owner, np.arange(len(sizes)))
        rank = np.arange(len(owner)) - begin[owner]
        prefix = thin[owner] & (rank <= sizes[owner] * (100 - percent) // 100)
        found.append((owner[prefix], mix(shingles[prefix] + np.uint64(0x5DEECE66D))))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _nodes(owner: np.ndarray, shingles: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and hash of each set."""
    sizes = np.bincount(owner, minlength=texts)
    total = np.zeros(texts, dtype=np.uint64)
    np.add.at(total, owner, mix(shingles + np.uint64(1)))
    return sizes, mix(total).view(np.int64)


def _sketches(owner: np.ndarray, shingles: np.ndarray, texts: int) -> np.ndarray:
    """A 256-bit parity sketch of each set, as four 64-bit columns."""
    sketch = np.zeros((SKETCH_WORDS, texts), dtype=np.uint64)
    place = mix(shingles + np.uint64(2))
    flips, word = np.uint64(1) << (place & np.uint64(63)), (place >> np.uint64(62)).astype(np.int64)
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[: len(owner)])
    for i in range(SKETCH_WORDS if len(first) else 0):
        sketch[i, owner[first]] = np.bitwise_xor.reduceat(np.where(word == i, flips, np.uint64(0)), first)
    return sketch.view(np.int64)


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches of ``a`` and ``b`` allow a link; false only if there is none."""
    distance = sum(F.bit_count(F.col(f"a_{s}").bitwiseXOR(F.col(f"b_{s}"))) for s in SKETCH)
    return (F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent) & (distance * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent))


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, compared in full."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text_a"):
            keep = np.zeros(batch.num_rows, dtype=bool)
            sets = [shingle_sets(batch.column(c), size) for c in ("text_a", "text_b")]
            bounds = [np.searchsorted(owner, np.arange(batch.num_rows + 1)) for owner, _ in sets]
            for i in range(batch.num_rows):
                one, two = (x[b[i] : b[i + 1]] for (_, x), b in zip(sets, bounds))
                union = len(distinct(np.concatenate([one, two]))[0])
                keep[i] = 100 * (len(one) + len(two) - union) >= percent * union
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    both = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked if their sets share at least ``percent`` of their union;
    ``component_id`` is the least ``doc_id`` reachable by links.  Documents without words are
    linked with nothing.  ``doc_id`` identifies a document; repeated rows are copies.
    """
    folder = run_folder(docs.sparkSession, "sketch-join")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            sizes, nodes = _nodes(*sets, batch.num_rows)
            sketches = map(pa.array, _sketches(*sets, batch.num_rows))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes), *sketches], ["doc_id", "n_shingles", "node", *SKETCH])

    def sign(batches: Iterator[pa.RecordBatch], table: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            owner, shingles = shingle_sets(batch.column("text"), size)
            sizes, nodes = _nodes(owner, shingles, batch.num_rows)
            copy = np.ones(batch.num_rows, dtype=bool)
            copy[np.unique(nodes, return_index=True)[1]] = False  # one of several equal sets speaks for all
            new = ~copy[owner]
            text, keys = _part_keys(owner[new], shingles[new], np.where(copy, 0, sizes), percent)
            if table is not None:
                known = in_table(table, keys)
                text, keys = text[known], keys[known]
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(nodes[text])], ["key", "node"])

    texts = docs.select("doc_id", "text")
    described = materialize(texts.mapInArrow(describe, f"doc_id {kind}, n_shingles long, node long, " + ", ".join(f"{x} long" for x in SKETCH)), f"{folder}/sets")
    signed = texts.select("text").mapInArrow(sign, "key long, node long")
    shared = signed.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most").select("key")
    # Keys of one document alone are most of all; a bit table holds them back where they are made.
    shared = materialize(shared, f"{folder}/shared")
    table = docs.sparkSession.sparkContext.broadcast(bit_table(shared.select(F.col("key").alias("anchor"))))
    again = texts.select("text").mapInArrow(lambda batches: sign(batches, table.value), "key long, node long")
    parts = materialize(again.distinct().join(shared, "key"), f"{folder}/parts")
    nodes = described.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), *(F.first(x).alias(x) for x in SKETCH))
    carried = parts.groupBy("node").agg(F.slice(F.array_sort(F.collect_list("key")), 1, CARRIED_KEYS).alias("keys"))
    wanted = materialize(nodes.join(carried, "node"), f"{folder}/nodes")
    # Texts that no pair needs are held back in the same way, before the join moves them.
    asked = docs.sparkSession.sparkContext.broadcast(bit_table(wanted.select(F.xxhash64("doc_id").alias("anchor"))))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_table(asked.value, batch.column("mark").to_numpy().view(np.uint64))))

    needed = texts.withColumn("mark", F.xxhash64("doc_id")).mapInArrow(ask, f"doc_id {kind}, text string, mark long")
    spoken = materialize(needed.join(wanted.select("doc_id", "node"), "doc_id").select("node", "text"), f"{folder}/texts")
    about = ["n", *SKETCH, "keys"]
    known = wanted.select("node", *about)
    parts = parts.join(known, "node")
    side = lambda frame, name, *more: frame.select(F.col("node").alias(name), *(F.col(x).alias(f"{name}_{x}") for x in about), *more)

    component = known.select("node", F.col("node").alias("component"))
    tested = links = None
    here = F.coalesce(F.array_min(F.array_intersect("a_keys", "b_keys")) == F.col("key"), F.lit(True))
    for turn in range(HUB_ROUNDS + 1):
        members = parts.join(component, "node")
        hub = F.min_by(F.struct("node", *about, "component"), F.xxhash64("node", F.lit(turn)))
        apart = members.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), hub.alias("hub")).filter("x < y")
        others = apart.select("key", "hub.*") if turn < HUB_ROUNDS else members.join(apart.select("key"), "key")
        ones, others = side(members, "a", "key", F.col("component").alias("of")), side(others, "b", F.col("key").alias("at"), F.col("component").alias("other"))
        different = F.col("of") != F.col("other") if turn < HUB_ROUNDS else F.col("of") < F.col("other")
        pairs = ones.join(others, (F.col("key") == F.col("at")) & different & _may_link(percent) & (F.lit(True) if turn < HUB_ROUNDS else here))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = materialize(pairs, f"{folder}/pairs-{turn}")
        if pairs.isEmpty():
            continue
        tested = pairs if tested is None else tested.union(pairs)
        found = materialize(_linked(pairs, spoken, size, percent), f"{folder}/links-{turn}")
        links = found if links is None else links.union(found)
        grouped = connected_components(links, f"{folder}/components-{turn}")
        component = known.select("node").join(grouped, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    classes = described.join(component, "node", "left").withColumn("class", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    least = classes.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return classes.join(least, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their 4-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=4, percent=85)
