"""Repeated passages found by a sparse suffix array.

Only the suffixes that begin at anchors are kept: one or more in every stretch of 30 words, and
at the same words in every copy of a passage.  They are sorted by the words they begin with, and
in document order where these are equal.  Each is compared with its neighbour before it, and the
match is extended word by word to the right and, from the anchor, to the left.  A match that
takes in all the words around the suffix settles it.  Otherwise the stretches of 50 words around
the anchor are looked up among those of all suffixes with the same beginning, so that a copy
further up is found as well.  The earliest copy stays.

A suffix carries as many words as a match can need, so extending needs no second look at the
texts; longer passages are covered by the matches at their further anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.anchors import GRAM_WORDS, Firsts, anchor_counts, bit_table, cut_words, document_order, in_table, joined_words, stretch_anchors
from tidewell.llm.words import Words, chunks, mix, range_hashes, split_words
from tidewell.session import materialize, run_folder
from tidewell.sources.tables import read_table

MIN_WORDS = 50
STRETCH_WORDS = 30


def _suffixes(docs: DataFrame, least: int, stretch: int, repeated: np.ndarray) -> DataFrame:
    """Suffixes at repeated anchors: place, and the words from there on (``suffix``) and ``ahead`` of it.

    Suffixes with the same ``shard`` begin with the same words.  Of equal rows in a task only
    the first carries words; the others are known to repeat it.
    """
    table = docs.sparkSession.sparkContext.broadcast(repeated)
    left, shared = stretch - GRAM_WORDS, least - (stretch - GRAM_WORDS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = Firsts()
        for batch in chunks(batches, "text"):
            words = split_words(batch.column("text"))
            hashes = words.hashes()
            _, place, anchor = stretch_anchors(words, hashes, stretch)
            new = np.append(True, place[1:] != place[:-1])[: len(place)] & in_table(table.value, anchor)
            place = place[new]
            owner = np.searchsorted(words.first, place, side="right") - 1
            begin, end = np.maximum(place - left, words.first[owner]), np.minimum(place + least + GRAM_WORDS, words.first[owner + 1])
            full = (end - place >= shared) & (end - begin >= least)  # a shorter rest is covered from an earlier anchor
            place, owner, begin, end = place[full], owner[full], begin[full], end[full]
            ids = batch.column("document").to_numpy(zero_copy_only=False)[owner]
            around = mix(range_hashes(hashes, begin, end) + (place - begin).astype(np.uint64))
            leads, later = firsts.mark(around, ids, place - words.first[owner])
            sent = leads | later
            place, owner, begin, end, ids, around, leads = (x[sent] for x in (place, owner, begin, end, ids, around, leads))
            suffix, ahead = (np.full(len(place), None, dtype=object) for _ in range(2))
            suffix[leads] = joined_words(words, place[leads], end[leads])
            some = leads & (begin < place)
            ahead[some] = joined_words(words, begin[some], place[some])
            shard = np.where(leads, range_hashes(hashes, place, place + shared), mix(around + place.astype(np.uint64)))
            columns = [shard.view(np.int64), ids, begin - words.first[owner], end - words.first[owner]]
            yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns), pa.array(suffix, pa.binary()), pa.array(ahead, pa.binary())], ["shard", "document", "begin", "end", "suffix", "ahead"])

    return docs.select(document_order(docs).alias("document"), "text").filter("document is not null").mapInArrow(cut, "shard long, document long, begin long, end long, suffix binary, ahead binary")


def _common(one: list[bytes], two: list[bytes]) -> int:
    """Number of words that two lists have in common from the start."""
    for k, (a, b) in enumerate(zip(one, two)):
        if a != b:
            return k
    return min(len(one), len(two))


def repeated_passages(docs: DataFrame, least: int = MIN_WORDS, stretch: int = STRETCH_WORDS) -> DataFrame:
    """``document``, ``begin`` and ``end``, in words, of matches with an earlier document or place.

    Every passage of ``least`` words or more that occurs before is covered, and nothing else.
    """
    folder = run_folder(docs.sparkSession, "sparse-suffixes")
    shared = least - (stretch - GRAM_WORDS)
    counts = materialize(anchor_counts(docs, stretch).filter("places > 1"), f"{folder}/anchors")
    suffixes = _suffixes(docs, least, stretch, bit_table(counts))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffix, ahead, place, seen = [], [], None, {}
        for batch in batches:
            spans = []
            for document, begin, end, after, before in zip(*(batch.column(c).to_pylist() for c in ("document", "begin", "end", "suffix", "ahead"))):
                if after is None:
                    spans.append((document, begin, end))
                    continue
                neighbour, suffix = suffix, after.split()
                left, ahead = ahead, (before or b"").split()[::-1]
                same_place, place = place == (document, begin), (document, begin)
                right = _common(neighbour, suffix)
                if right < shared:
                    seen = {}
                elif same_place:
                    continue
                elif right == len(suffix) and _common(left, ahead) == len(ahead):
                    spans.append((document, begin, end))
                    continue
                words = ahead[::-1] + suffix
                for at in range(min(len(ahead), len(words) - least) + 1):
                    if at + least >= len(ahead) + shared:
                        around, here = hash(tuple(words[at : at + least])), (document, begin + at)
                        if seen.setdefault(around, here) != here:
                            spans.append((*here, begin + at + least))
            yield pa.record_batch([pa.array([s[i] for s in spans], pa.int64()) for i in range(3)], ["document", "begin", "end"])

    beginning = F.substring_index(F.col("suffix").cast("string"), " ", shared + 1)  # a blank stands before the first word
    ordered = suffixes.repartition("shard").withColumn("beginning", beginning).sortWithinPartitions("beginning", "document", "begin")
    return ordered.drop("beginning").mapInArrow(compare, "document long, begin long, end long")


def _kept(words: Words, removed: np.ndarray) -> dict[str, pa.Array]:
    data, kept = words.data.tobytes(), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        left = np.flatnonzero(~removed[a:b]) + a
        kept.append(b" ".join([data[x:y] for x, y in zip(words.start[left].tolist(), words.end[left].tolist())]).decode())
    total = np.concatenate([[0], np.cumsum(removed)])
    return {"n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(total[words.first[1:]] - total[words.first[:-1]], pa.int64()), "kept": pa.array(kept, pa.string())}


def drop_repeated_passages(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words, joined by one space.

    Null and empty texts have no words.  Rows with the same ``doc_id`` are copies of one
    document and get the same result; a document without one keeps all its words.
    """
    return cut_words(docs, repeated_passages(docs, least), "n_words long, n_removed long, kept string", _kept)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents"))
