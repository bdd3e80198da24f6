"""Benchmark decontamination: documents that hold a benchmark item, exactly or nearly.

A random walk embeds a string so that a small edit distance becomes a small Hamming distance:
at each step the current character is written out, and a random function of step and
character says whether to move on.  Walks start at every word of every document and of every
item.  Several hash tables each compare a random sample of the walk's steps; a walk that
agrees with an item's walk in one table marks an item-sized window, whose edit distance to
the item is then computed exactly.  An edited passage is found from any stretch that its edits
leave alone, since each word of an item starts a walk.

Items too short for several walks are found without chance: cut into one piece more than the
edits allowed, one piece at least stands unchanged in every copy, and an automaton locates all
pieces.

Items are matched in blocks of bounded size against all documents, in one pass for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewell.llm.words import Words, chunks, split_words
from tidewell.sources.tables import read_table

STEPS = 48
SAMPLES = 16
TABLES = 4
SHORT_BYTES = 100
MAX_EDIT_SHARE = 0.1
BLOCK_ITEMS = 20_000
FILTER_BITS = 22

_rng = np.random.default_rng(11)
_MOVES = _rng.integers(0, 2, (STEPS, 256)).astype(np.int32)
_SAMPLED = np.zeros((TABLES, STEPS), dtype=bool)
for _table in _SAMPLED:
    _table[_rng.choice(STEPS, SAMPLES, replace=False)] = True
# Case and the kind of white space do not tell passages apart.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


def _walk(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash of the sampled steps of the walk from each start, one row per table."""
    padded = np.append(_FOLD[data], np.zeros(STEPS, dtype=np.uint8))
    at = start.astype(np.int32)
    hashes = np.full((TABLES, len(start)), 7, dtype=np.uint64)
    for step in range(STEPS):
        seen = padded[at]
        for table in np.flatnonzero(_SAMPLED[:, step]):
            hashes[table] = hashes[table] * np.uint64(0x9E3779B97F4A7C15) + seen
        at += _MOVES[step][seen]
    return hashes + np.arange(TABLES, dtype=np.uint64)[:, None]


def infix_distance(item: bytes, text: bytes) -> int:
    """Least edit distance between ``item`` and any part of ``text``, by bit-parallel columns."""
    size = len(item)
    if item in text or not size:
        return 0
    masks: dict[int, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    every, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = every, 0, size
    best = score
    for c in text:
        equal = masks.get(c, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (every & ~(across | plus)), plus & across
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = up << 1, down << 1
        plus = every & (down | ~(equal | minus | up))
        minus = up & (equal | minus)
    return best


class _Index:
    """Walks of a block of items."""

    def __init__(self, items: list[tuple[object, bytes]]):
        self.items = [(key, _FOLD[np.frombuffer(text, np.uint8)].tobytes()) for key, text in items]
        words: Words = split_words(pa.array([text.decode("utf-8", "replace") for _, text in items], pa.string()))
        owner = words.text_of_word()
        long = np.diff(words.text_bounds)[owner] >= SHORT_BYTES
        whole = long & (words.start + STEPS <= words.text_bounds[1:][owner])  # a walk must not leave its item
        self.owner, self.place = owner[whole], (words.start - words.text_bounds[:-1][owner])[whole]
        keys = _walk(words.data, words.start[whole]).ravel()
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.seen[keys >> np.uint64(64 - FILTER_BITS)] = True
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item, (_, text) in enumerate(self.items):
            if len(text) < SHORT_BYTES:
                edges = np.linspace(0, len(text), int(MAX_EDIT_SHARE * len(text)) + 2).astype(int).tolist()
                for a, b in zip(edges, edges[1:]):
                    pieces.setdefault(text[a:b].decode("latin-1"), []).append((item, b))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        if pieces:
            self.pieces.make_automaton()

    def _short(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(text, item, place) wherever a piece of a short item stands; one of under ten bytes must be whole words."""
        for text, (low, high) in enumerate(zip(words.text_bounds.tolist(), words.text_bounds[1:].tolist())):
            letters = _FOLD[words.data[low:high]].tobytes().decode("latin-1")
            for end, places in self.pieces.iter(letters):
                for item, offset in places:
                    begin, size = end + 1 - offset, len(self.items[item][1])
                    around = letters[max(0, begin - 1) : max(0, begin)] + letters[begin + size : begin + size + 1]
                    if MAX_EDIT_SHARE * size >= 1 or not any(c.isalnum() or c > "\x7f" for c in around):
                        yield text, item, low + begin

    def leaks(self, words: Words) -> list[tuple[int, int, int, int]]:
        """(text, item, byte offset, edit distance) of the nearest window for each text and item."""
        spots = set(self._short(words)) if len(self.pieces) else set()
        for hashes in _walk(words.data, words.start) if len(self.keys) and len(words.start) else ():
            for word in np.flatnonzero(self.seen[hashes >> np.uint64(64 - FILTER_BITS)]):
                low, high = np.searchsorted(self.keys, hashes[word], "left"), np.searchsorted(self.keys, hashes[word], "right")
                for hit in self.order[low:high] % len(self.owner):
                    spots.add((int(np.searchsorted(words.text_bounds, words.start[word], "right")) - 1, int(self.owner[hit]), int(words.start[word] - self.place[hit])))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, begin in sorted(spots):
            if best.get((text, item), (1, 0))[0] == 0:
                continue
            wanted = self.items[item][1]
            most = int(MAX_EDIT_SHARE * len(wanted))
            low, high = words.text_bounds[text], words.text_bounds[text + 1]
            window = _FOLD[words.data[max(low, begin - most) : min(high, begin + len(wanted) + most)]].tobytes()
            distance = infix_distance(wanted, window)
            if distance <= most:
                best[text, item] = min(best.get((text, item), (distance, begin - int(low))), (distance, begin - int(low)))
        return [(text, item, begin, distance) for (text, item), (distance, begin) in sorted(best.items())]


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``begin`` (byte offset) and ``distance`` for each item that a document holds.

    An item is held if some part of the text is within a tenth of the item's length in edits.
    ``items`` has ``item_id`` and ``text``; it is read in blocks, so its size is not bounded by
    memory.  Null and empty texts hold nothing, and null or blank items are held by nothing.
    """
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()

    def against(block: list[tuple[object, bytes]]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _Index(block)
            for batch in chunks(batches, "text", 1 << 19):
                found = index.leaks(split_words(batch.column("text")))
                ids = batch.column("doc_id").take(pa.array([f[0] for f in found], pa.int64()))
                keys = pa.array([block[f[1]][0] for f in found], item_type)
                yield pa.record_batch([ids, keys, pa.array([f[2] for f in found], pa.int64()), pa.array([f[3] for f in found], pa.int64())], ["doc_id", "item_id", "begin", "distance"])

        return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kinds[0]}, item_id {kinds[1]}, begin long, distance long")

    item_type = items.select("item_id").limit(0).toArrow().schema.field("item_id").type
    blocks, block = [], []
    for row in items.select("item_id", "text").toLocalIterator():
        if row["text"] and row["text"].strip():
            block.append((row["item_id"], row["text"].strip().encode()))
        if len(block) == BLOCK_ITEMS:
            blocks.append(against(block))
            block = []
    return reduce(DataFrame.union, blocks + [against(block)] if block or not blocks else blocks)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
