"""Ranked search: the documents whose words fit each query best.

Documents become lists of the queries' terms, written as a table once for a block of queries.
Every task then indexes some thousand documents at a time.  A term's posting list is clustered
into blocks of similar documents, and a block is summed up by the greatest value of each term in
it, which bounds the score of all its documents.  A query looks only into the lists that its
other terms cannot do without, and there only into blocks whose bound reaches the least of the
best scores so far.  Bounds are exact integers, so no document is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.words import byte_set, chunks, distinct, split_words
from tidewell.session import materialize, run_folder
from tidewell.sources.tables import read_table

TOP = 20
MOST_TERMS = 1 << 14  # of a block of queries
SHARD_CELLS = 1 << 23  # documents times terms that are indexed at a time
BLOCK_DOCUMENTS = 64

# Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII.
_SEPARATORS = byte_set(range(0x00, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x80))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text of each term, and the number of terms of each text; A-Z count as a-z."""
    words = split_words(texts, _SEPARATORS)
    return words.hashes(lower=True), words.text_of_word(), words.counts


class Queries:
    """A block of queries: distinct terms, and how often each query has them."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        self.ids = ids
        terms, owner, _ = _terms(texts)
        self.vocabulary = np.unique(terms)
        cells, self.repeats = distinct(owner * len(self.vocabulary) + np.searchsorted(self.vocabulary, terms))
        self.term = cells % max(1, len(self.vocabulary))
        self.first = np.searchsorted(cells, np.arange(len(ids) + 1) * len(self.vocabulary))


def _query_blocks(items: DataFrame) -> Iterator[Queries]:
    """All queries in blocks of a bounded number of terms."""
    kind = items.select("item_id").limit(0).toArrow().schema.field("item_id").type
    rows, size = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        rows.append(row)
        size += len(row["text"] or "") // 2 + 1  # a term and what parts it from the next take two characters
        if size >= MOST_TERMS:
            yield Queries(pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string()))
            rows, size = [], 0
    if rows:
        yield Queries(pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string()))


def term_lists(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, its number of terms (``length``), and which ``terms`` of the vocabulary it has how often (``counts``)."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            terms, owner, lengths = _terms(batch.column("text"))
            at = np.searchsorted(vocabulary, terms).clip(max=len(vocabulary) - 1)
            known = vocabulary[at] == terms
            cells, counts = distinct(owner[known] * len(vocabulary) + at[known])
            bounds = pa.array(np.searchsorted(cells, np.arange(batch.num_rows + 1) * len(vocabulary)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (cells % len(vocabulary), counts)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(index, f"doc_id {kind}, length long, terms array<int>, counts array<int>")


def term_values(counts: np.ndarray, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a term is worth by its count in a document of a length; more counts and shorter texts are worth more."""
    size = 75 + 25 * lengths * documents // terms
    return 1_000_000_000 * counts // (1000 * counts + 12 * size)


class _Index:
    """Values of all terms in some documents, and blocks of similar documents for each term."""

    def __init__(self, values: np.ndarray, queries: Queries):
        self.values, self.queries = values, queries
        self.most = values.max(axis=0, initial=0)
        self._blocks: dict[int, tuple] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Documents with a term ordered by block, where blocks begin, and their greatest ``values`` of the ``columns``.

        Columns are the terms of the queries that have this one.
        """
        if term not in self._blocks:
            q = self.queries
            having = np.searchsorted(q.first, np.flatnonzero(q.term == term), side="right") - 1
            columns = np.unique(np.concatenate([q.term[q.first[i] : q.first[i + 1]] for i in having]))
            docs = np.flatnonzero(self.values[:, term])
            values = self.values[np.ix_(docs, columns)]
            # Each document joins the most similar one of some that stand for a block.
            vectors = values.astype(np.float32)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            block = np.argmax(vectors @ vectors[::BLOCK_DOCUMENTS].T, axis=1)
            order = np.argsort(block, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(block[order]) > 0))
            self._blocks[term] = docs[order], first, np.maximum.reduceat(values[order], first, axis=0), columns
        return self._blocks[term]

    def best(self, terms: np.ndarray, weights: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``top`` ones, and their scores, all above 0 and at least ``least``."""
        score = lambda docs: self.values[np.ix_(docs, terms)].astype(np.int64) @ weights
        bound = self.most[terms].astype(np.int64) * weights
        order = np.argsort(-bound, kind="stable")
        rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # what a document without the earlier terms can reach
        seen, found, scores = np.zeros(len(self.values), dtype=bool), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at, term in enumerate(terms[order]):
            if rest[at] < max(least, 1):
                break
            if not self.most[term]:
                continue
            docs, first, most, columns = self.blocks(int(term))
            reaches = most[:, np.searchsorted(columns, terms)].astype(np.int64) @ weights >= max(least, 1)
            docs = docs[np.repeat(reaches, np.diff(np.append(first, len(docs))))]
            docs = docs[~seen[docs]]
            seen[docs] = True
            found.append(docs)
            scores.append(score(docs))
            every = np.concatenate(scores)
            if len(every) >= top:
                least = max(least, int(np.partition(every, -top)[-top]))
        found, scores = np.concatenate(found), np.concatenate(scores)
        good = scores >= max(least, 1)
        return found[good], scores[good]


def _search_block(docs: DataFrame, queries: Queries, top: int, folder: str) -> DataFrame:
    """``query``, ``item_id``, ``doc_id`` and ``score`` of all documents that may be among the best."""
    spark = docs.sparkSession
    lists = materialize(term_lists(docs, queries.vocabulary).filter("length > 0"), f"{folder}/terms")
    documents, total = lists.agg(F.count("*"), F.sum("length")).first()
    having = np.zeros(len(queries.vocabulary), dtype=np.int64)
    counted = lists.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    having[counted.column("term").to_numpy()] = counted.column("count").to_numpy()
    worth = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in having.tolist()], dtype=np.int64)
    weights = worth[queries.term] * queries.repeats
    shared = spark.sparkContext.broadcast((queries, weights))
    rows = max(BLOCK_DOCUMENTS, SHARD_CELLS // max(1, len(queries.vocabulary)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        least = np.zeros(len(queries.ids), dtype=np.int64)
        for batch in (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows)):
            terms, counts = batch.column("terms"), batch.column("counts")
            owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(terms).to_numpy())
            values = np.zeros((batch.num_rows, len(queries.vocabulary)), dtype=np.int32)
            lengths = batch.column("length").to_numpy()
            values[owner, terms.flatten().to_numpy()] = term_values(counts.flatten().to_numpy().astype(np.int64), lengths[owner], documents, total)
            index = _Index(values, queries)
            place = np.empty(batch.num_rows, dtype=np.int64)
            place[pc.array_sort_indices(batch.column("doc_id")).to_numpy()] = np.arange(batch.num_rows)
            found = []
            for i in range(len(queries.ids)):
                mine = slice(queries.first[i], queries.first[i + 1])
                docs, scores = index.best(queries.term[mine], weights[mine], top, int(least[i]))
                chosen = np.lexsort((place[docs], -scores))[:top]
                if len(chosen) == top:
                    least[i] = scores[chosen[-1]]
                found.append((np.full(len(chosen), i), docs[chosen], scores[chosen]))
            query, docs, scores = (pa.array(np.concatenate(x)) for x in zip(*found))
            yield pa.record_batch([query, queries.ids.take(query), batch.column("doc_id").take(docs), scores], ["query", "item_id", "doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    item = spark.createDataFrame(pa.table({"item_id": queries.ids})).schema["item_id"].dataType.simpleString()
    return lists.mapInArrow(search, f"query long, item_id {item}, doc_id {kind}, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents for each row of ``items``.

    Both tables have a ``text``, and an id of their own.  Documents that share no term with the
    item, null texts among them, are not ranked; equal scores are ranked by ``doc_id``, null
    last.  Every row of ``docs`` counts and is ranked on its own, repeats included; repeated
    rows of ``items`` are one item.
    """
    folder, found = run_folder(docs.sparkSession, "lexical-search"), []
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    for number, queries in enumerate(_query_blocks(items)):
        if not len(queries.vocabulary):
            continue
        candidates = _search_block(docs, queries, top, f"{folder}/{number}")
        ranked = candidates.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
        found.append(materialize(ranked.select("item_id", "rank", "doc_id", "score"), f"{folder}/{number}/found"))
    if not found:
        return items.join(docs.select("doc_id"), F.lit(False)).select("item_id", F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.union, found)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
