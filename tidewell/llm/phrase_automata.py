"""Repeated passages found by automata of phrases.

A phrase is a fixed number of words.  Every word covered by a phrase that also begins earlier
(in a document of smaller id, or earlier in the same one) is removed.

Stretches of text around anchors seen more than once are sent to the shard of their anchor, so
all places of a phrase meet in one shard.  A shard confirms which phrases recur, compiles them
into Aho-Corasick automata of bounded size, and streams its stretches through them to locate
every occurrence.  Of equal stretches in one task only the first is sent.  An anchor in very
many places is split up by phrase.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.anchors import Firsts, anchor_counts, bit_table, cut_words, document_order, in_table, joined_words, stretch_anchors
from tidewell.llm.words import Words, chunks, mix, range_hashes, split_words
from tidewell.session import materialize, run_folder
from tidewell.sources.tables import read_table

PHRASE_WORDS = 20
HOT_PLACES = 5_000
AUTOMATON_BYTES = 1 << 20


def _stretches(docs: DataFrame, size: int, repeated: np.ndarray, hot: np.ndarray) -> DataFrame:
    """Runs of phrases with one anchor: shard, document, first word, number of phrases, and the words.

    Without words, all phrases of the run are known to begin earlier.
    """
    tables = docs.sparkSession.sparkContext.broadcast((repeated, hot))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (repeated, hot), firsts = tables.value, Firsts()
        for batch in chunks(batches, "text"):
            words = split_words(batch.column("text"))
            hashes = words.hashes()
            phrase, place, anchor = stretch_anchors(words, hashes, size)
            chosen = in_table(repeated, anchor)
            phrase, place, anchor = phrase[chosen], place[chosen], anchor[chosen]
            alone = in_table(hot, anchor)
            new = np.append(True, (place[1:] != place[:-1]) | (phrase[1:] != phrase[:-1] + 1) | alone[1:])[: len(phrase)]
            first = np.flatnonzero(new)
            many = np.diff(np.append(first, len(phrase)))
            start, anchor, alone = phrase[first], anchor[first], alone[first]
            content = range_hashes(hashes, start, start + many + size - 1)
            owner = np.searchsorted(words.first, start, side="right") - 1
            ids = batch.column("document").to_numpy(zero_copy_only=False)[owner]
            leads, later = firsts.mark(content, ids, start - words.first[owner])
            sent = leads | later
            start, many, anchor, alone, content, owner, ids, leads = (x[sent] for x in (start, many, anchor, alone, content, owner, ids, leads))
            texts = np.full(len(start), None, dtype=object)
            texts[leads] = joined_words(words, start[leads], (start + many + size - 1)[leads])
            shard = np.where(leads, np.where(alone, content, anchor), mix(content + start.astype(np.uint64)))
            # Neighbouring runs that are known to repeat go as one.
            goes_on = np.append(False, ~leads[1:] & ~leads[:-1] & (start[1:] == (start + many)[:-1]))[: len(start)]
            kept = np.flatnonzero(~goes_on)
            many = np.add.reduceat(many, kept) if len(kept) else many
            shard, ids, start, owner, texts = shard[kept], ids[kept], start[kept], owner[kept], texts[kept]
            yield pa.record_batch(
                [pa.array(shard.view(np.int64)), pa.array(ids, pa.int64()), pa.array(start - words.first[owner], pa.int64()), pa.array(many, pa.int64()), pa.array(texts, pa.binary())],
                ["shard", "document", "begin", "phrases", "words"],
            )

    return docs.select(document_order(docs).alias("document"), "text").filter("document is not null").mapInArrow(cut, "shard long, document long, begin long, phrases long, words binary")


def _locate(rows: list[tuple[int, int, bytes]], size: int) -> Iterator[tuple[int, int, int]]:
    """Spans of phrases that are not the first of their kind, from (document, first word, words).

    Each distinct word stands as one character in the automaton, which keeps it small.
    """
    letters: dict[bytes, str] = {}
    texts = ["".join([letters.get(w) or letters.setdefault(w, chr(0x10000 + len(letters))) for w in text.split()]) for _, _, text in rows]
    first: dict[str, tuple[int, int]] = {}
    recurring: set[str] = set()
    for (doc, begin, _), text in zip(rows, texts):
        for i in range(len(text) - size + 1):
            phrase, place = text[i : i + size], (doc, begin + i)
            other = first.setdefault(phrase, place)
            if other is not place:
                recurring.add(phrase)
                if place < other:
                    first[phrase] = place
    automaton = ahocorasick.Automaton()
    for phrase in recurring:
        automaton.add_word(phrase, first[phrase])
    if not recurring:
        return
    automaton.make_automaton()
    for (doc, begin, _), text in zip(rows, texts):
        span = None
        for end, place in automaton.iter(text):
            start = begin + end + 1 - size
            if (doc, start) != place:
                if span and start <= span[1]:
                    span = span[0], start + size
                else:
                    if span:
                        yield doc, *span
                    span = start, start + size
        if span:
            yield doc, *span


def repeated_spans(docs: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """``document``, ``begin`` and ``end``, in words, of phrases that also begin earlier."""
    folder = run_folder(docs.sparkSession, "phrase-automata")
    counts = materialize(anchor_counts(docs, size).filter("places > 1"), f"{folder}/anchors")
    stretches = _stretches(docs, size, bit_table(counts), bit_table(counts.filter(F.col("places") > HOT_PLACES)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: list) -> pa.RecordBatch:
            spans = list(_locate(rows, size))
            return pa.record_batch([pa.array([s[i] for s in spans], pa.int64()) for i in range(3)], ["document", "begin", "end"])

        rows, held, last = [], 0, None
        for batch in batches:
            begin, phrases = batch.column("begin").to_numpy(), batch.column("phrases").to_numpy()
            known = batch.column("words").is_null()
            ends = pa.array(begin + phrases + size - 1)
            yield pa.record_batch([batch.column("document"), batch.column("begin"), ends], ["document", "begin", "end"]).filter(known)
            sent = batch.filter(pc.invert(known))
            for shard, doc, at, text in zip(*(sent.column(c).to_pylist() for c in ("shard", "document", "begin", "words"))):
                if shard != last and held > AUTOMATON_BYTES:  # all places of a phrase lie in one shard
                    yield found(rows)
                    rows, held = [], 0
                rows.append((doc, at, text))
                held, last = held + len(text), shard
        yield found(rows)

    return stretches.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "document long, begin long, end long")


def _digest(words: Words, removed: np.ndarray) -> dict[str, pa.Array]:
    data, kept = words.data.tobytes(), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        left = np.flatnonzero(~removed[a:b]) + a
        kept.append(hashlib.sha256(b" ".join([data[x:y] for x, y in zip(words.start[left].tolist(), words.end[left].tolist())])).hexdigest())
    removed = np.concatenate([[0], np.cumsum(removed)])
    return {"n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(removed[words.first[1:]] - removed[words.first[:-1]], pa.int64()), "kept_sha256": pa.array(kept, pa.string())}


def deduplicated_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of the kept words of every document.

    Null and empty texts have no words.  Rows with the same ``doc_id`` are copies of one
    document and get the same result; a document without one keeps all its words.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cut_words(docs, repeated_spans(docs), "n_words long, n_removed long, kept_sha256 string", _digest)
