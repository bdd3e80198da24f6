"""Anchors: places in texts that are chosen by content, so that equal passages share them.

Of the k-word sequences in every stretch of ``span`` words, the one of least hash is an
anchor.  Only anchors seen at least twice can lie in a repeated passage.  Which ones those are
is kept in a bit table of fixed size: it may let other anchors through, which later steps find
to be unrepeated, but never holds one back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidewell.llm.words import Words, chunks, distinct, range_hashes, split_words

GRAM_WORDS = 8
TABLE_BITS = 27


def stretch_anchors(words: Words, hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each stretch of ``span`` words in one text: its first word, its anchor's first word and hash."""
    stretches = words.windows(span)
    if not len(stretches):
        return stretches, stretches, np.zeros(0, np.uint64)
    at = np.arange(len(hashes) - GRAM_WORDS + 1)
    grams = range_hashes(hashes, at, at + GRAM_WORDS)
    least, place = grams[stretches], stretches.copy()
    for shift in range(1, span - GRAM_WORDS + 1):
        other = grams[stretches + shift]
        less = other < least
        least, place = np.where(less, other, least), np.where(less, stretches + shift, place)
    return stretches, place, least


def anchor_counts(docs: DataFrame, span: int) -> DataFrame:
    """``anchor`` hashes and how many places of ``docs`` they have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = split_words(batch.column("text"))
            _, place, anchor = stretch_anchors(words, words.hashes(), span)
            new = np.append(True, place[1:] != place[:-1])[: len(place)]
            keys, times = distinct(anchor[new])
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(times, pa.int64())], ["anchor", "places"])

    return docs.select("text").mapInArrow(count, "anchor long, places long").groupBy("anchor").agg(F.sum("places").alias("places"))


def bit_table(anchors: DataFrame) -> np.ndarray:
    """A table with the bit of each ``anchor`` set, combined on the cluster; its size is fixed."""
    bit = F.shiftrightunsigned("anchor", 64 - TABLE_BITS)
    words = anchors.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - TABLE_BITS}) & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return table.view(np.uint64)


def in_table(table: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    bit = anchor >> np.uint64(64 - TABLE_BITS)
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def document_order(docs: DataFrame) -> Column:
    """A whole number for each ``doc_id``: itself if it is one, else its hash."""
    whole = isinstance(docs.schema["doc_id"].dataType, IntegralType)
    return F.col("doc_id").cast("long") if whole else F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id"))


class Firsts:
    """The first of all equal passages that a task has seen, by document and place."""

    def __init__(self) -> None:
        self._seen = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def mark(self, content: np.ndarray, document: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each passage is the first of its content so far, and whether it comes later than that.

        A passage at the same place of the same document, as in repeated rows, is neither.
        """
        old = len(self._seen[0])
        content, document, place = (np.concatenate(x) for x in zip(self._seen, (content, document, place)))
        rows = np.lexsort((place, document, content))
        begins = np.append(True, content[rows][1:] != content[rows][:-1])[: len(rows)]
        lead = rows[np.flatnonzero(begins)][np.cumsum(begins) - 1]
        first, later = np.zeros(len(rows), dtype=bool), np.zeros(len(rows), dtype=bool)
        first[rows] = begins
        later[rows] = (document[rows] != document[lead]) | (place[rows] != place[lead])
        self._seen = content[first], document[first], place[first]
        return first[old:], later[old:]


def joined_words(words: Words, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    """The words ``start[i]:end[i]`` with one space before, between and after them."""
    data = words.data.tobytes()
    return [b" " + b" ".join(data[a:b].split()) + b" " for a, b in zip(words.start[start].tolist(), words.end[end - 1].tolist())]


def cut_words(docs: DataFrame, spans: DataFrame, schema: str, report) -> DataFrame:
    """Apply ``report(words, removed)`` to whole texts, ``removed`` marking the words that ``spans`` cover.

    ``spans`` has ``document``, a number as of ``document_order``, and ``begin`` and ``end`` in words.
    """
    merged = spans.groupBy("document").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = split_words(batch.column("text"))
            edges = np.zeros(len(words.start) + 1, dtype=np.int64)
            for first, found in zip(words.first.tolist(), batch.column("spans").to_pylist()):
                for span in found or ():
                    edges[first + span["begin"]] += 1
                    edges[first + span["end"]] -= 1
            columns = report(words, np.cumsum(edges[:-1]) > 0)
            yield pa.record_batch([batch.column("doc_id"), *columns.values()], ["doc_id", *columns])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", document_order(docs).alias("document")).join(merged, "document", "left").select("doc_id", "text", "spans").mapInArrow(cut, f"doc_id {kind}, {schema}")
