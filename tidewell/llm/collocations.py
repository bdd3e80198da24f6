"""Collocations: phrases whose words occur together more often than apart.

Words get ids by frequency.  A pair of ids is an address in a square matrix that is cut into
tiles: a tile with many pairs is counted with one dense ``bincount``, the others as sorted
coordinates.  Frequent pairs are ranked in turn and paired with the word that follows, which
counts phrases of three words, and so on.  Only the most frequent ids are ranked, so that every
task holds the ranking in a fixed space; rarer words go by their hash among the coordinates.

A phrase can be frequent only if the phrases inside it are.  Which those are is kept in a bit
table of fixed size, which may let others through but never holds one back; the counts
themselves are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.anchors import bit_table, in_table
from tidewell.llm.words import byte_set, chunks, distinct, mix, split_words, text_hashes
from tidewell.session import materialize, run_folder
from tidewell.sources.tables import read_table

MOST_WORDS = 3
LEAST_COUNT = 10
COVERED_PERCENT = 50
TOP = 2000
RANKED = 8192
TILE = 1024
SCALE = 1_000_000
SALTS = 64
PIECE_BYTES = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BREAKS = byte_set(*b".,;:!?", range(0x0A, 0x0E))
_SEPARATORS = _BREAKS | byte_set(0x20, 0x09)


class _Phrases:
    """Symbols of all phrases of a piece of the corpus: hashes of their language and words."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = split_words(batch.column("text"), _SEPARATORS)
        owner = self.words.text_of_word()
        self.language = owner
        # The factor keeps the word "de" in language "en" apart from the word "en" in language "de".
        languages = text_hashes(batch.column("lang")) * _FACTOR
        self.symbols = [mix(languages[owner] + self.words.hashes(lower=True))]
        section = np.cumsum(_BREAKS[self.words.data], dtype=np.int64)[self.words.start] if len(owner) else owner
        self.joined = [np.ones(len(owner), dtype=bool), (section[1:] == section[:-1]) & (owner[1:] == owner[:-1])]

    def of(self, size: int) -> np.ndarray:
        """Symbol of the phrase of ``size`` words that begins at each word, also where there is none."""
        while len(self.symbols) < size:
            k = len(self.symbols)
            self.symbols.append(mix(self.symbols[-1][:-1] * _FACTOR + self.symbols[0][k:]))
        return self.symbols[size - 1]

    def starts(self, size: int) -> np.ndarray:
        """Whether ``size`` words from here on lie in one section of one text."""
        while len(self.joined) < size:
            self.joined.append(self.joined[-1][:-1] & self.joined[1][len(self.joined) - 1 :])
        return self.joined[size - 1]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")


def _ids(ranked: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Rank of each symbol; -1 for those beyond the ranking."""
    if not len(ranked):
        return np.full(len(symbols), -1)
    order = np.argsort(ranked)
    at = np.searchsorted(ranked, symbols, sorter=order).clip(max=len(ranked) - 1)
    return np.where(ranked[order[at]] == symbols, order[at], -1)


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids below ``RANKED`` and how often each occurs."""
    across = RANKED // TILE
    tile = left // TILE * across + right // TILE
    dense = np.bincount(tile, minlength=across * across) >= TILE * TILE // 8
    found = []
    for t in np.flatnonzero(dense):
        here = tile == t
        counts = np.bincount(left[here] % TILE * TILE + right[here] % TILE, minlength=TILE * TILE)
        cells = np.flatnonzero(counts)
        found.append((t // across * TILE + cells // TILE, t % across * TILE + cells % TILE, counts[cells]))
    rest = ~dense[tile]
    cells, counts = distinct(left[rest] * RANKED + right[rest])
    found.append((cells // RANKED, cells % RANKED, counts))
    return tuple(np.concatenate(x) for x in zip(*found))


def _word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``symbol`` and ``n`` of every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", PIECE_BYTES):
            phrases = _Phrases(batch)
            symbols, first, counts = np.unique(phrases.of(1), return_index=True, return_counts=True)
            langs = batch.column("lang").take(pa.array(phrases.language[first]))
            yield pa.record_batch([langs, pa.array(symbols.view(np.int64)), pa.array(counts, pa.int64())], ["lang", "symbol", "n"])

    return _texts(docs).mapInArrow(count, "lang string, symbol long, n long").groupBy("lang", "symbol").agg(F.sum("n").alias("n"))


def _ranking(counts: DataFrame) -> np.ndarray:
    """Symbols of the most frequent rows, at most ``RANKED``."""
    top = counts.orderBy(F.desc("n"), "symbol").limit(RANKED).select("symbol").toArrow()
    return top.column("symbol").to_numpy().view(np.uint64)


def _bits(counts: DataFrame) -> np.ndarray:
    return bit_table(counts.select(F.col("symbol").alias("anchor")))


def _phrase_counts(docs: DataFrame, size: int, words: DataFrame, shorter: DataFrame) -> DataFrame:
    """``symbol`` and ``n`` of phrases of ``size`` words, from the frequent ones of a word less."""
    tables = docs.sparkSession.sparkContext.broadcast((_ranking(shorter), _ranking(words), _bits(shorter)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, lasts, frequent = tables.value
        for batch in chunks(batches, "text", PIECE_BYTES):
            phrases = _Phrases(batch)
            inside = phrases.of(size - 1)
            known = in_table(frequent, inside)
            at = np.flatnonzero(phrases.starts(size) & known[:-1] & known[1:])
            left, right = _ids(firsts, inside[at]), _ids(lasts, phrases.of(1)[at + size - 1])
            ranked = (left >= 0) & (right >= 0)
            left, right, counts = count_pairs(left[ranked], right[ranked])
            symbols = mix(firsts[left] * _FACTOR + lasts[right])
            others, more = distinct(phrases.of(size)[at[~ranked]])
            yield pa.record_batch([pa.array(np.concatenate([symbols, others]).view(np.int64)), pa.array(np.concatenate([counts, more]), pa.int64())], ["symbol", "n"])

    return _texts(docs).mapInArrow(count, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n"))


def _cuts(docs: DataFrame, most: int, found: DataFrame) -> DataFrame:
    """``symbol`` of each phrase in ``found``, and those of both parts for each ``cut`` after some words."""
    table = docs.sparkSession.sparkContext.broadcast(_bits(found))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", PIECE_BYTES):
            phrases = _Phrases(batch)
            for size in range(2, most + 1):
                at = np.flatnonzero(phrases.starts(size))
                at = at[in_table(table.value, phrases.of(size)[at])]
                symbols, first = np.unique(phrases.of(size)[at], return_index=True)
                for k in range(1, size):
                    parts = phrases.of(k)[at[first]], phrases.of(size - k)[at[first] + k]
                    columns = [pa.array(x.view(np.int64)) for x in (symbols, *parts)]
                    yield pa.record_batch([*columns, pa.array(np.full(len(first), size), pa.int32()), pa.array(np.full(len(first), k), pa.int32())], ["symbol", "left", "right", "size", "cut"])

    rows = _texts(docs).mapInArrow(cut, "symbol long, left long, right long, size int, cut int")
    return rows.groupBy("symbol", "cut").agg(*(F.max(c).alias(c) for c in ("left", "right", "size")))


def _spelled(docs: DataFrame, most: int, chosen: DataFrame) -> DataFrame:
    """``symbol`` and ``phrase``, its words joined by spaces, for the phrases in ``chosen``."""
    table = docs.sparkSession.sparkContext.broadcast(_bits(chosen))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", PIECE_BYTES):
            phrases = _Phrases(batch)
            data = phrases.words.data.tobytes()
            for size in range(2, most + 1):
                at = np.flatnonzero(phrases.starts(size))
                at = at[in_table(table.value, phrases.of(size)[at])]
                symbols, first = np.unique(phrases.of(size)[at], return_index=True)
                bounds = [(phrases.words.start[at[first] + k].tolist(), phrases.words.end[at[first] + k].tolist()) for k in range(size)]
                texts = [b" ".join([data[a[i] : b[i]] for a, b in bounds]).lower() for i in range(len(first))]
                yield pa.record_batch([pa.array(symbols.view(np.int64)), pa.array(texts, pa.binary()).cast(pa.string())], ["symbol", "phrase"])

    return _texts(docs).mapInArrow(spell, "symbol long, phrase string").distinct()


def collocations(docs: DataFrame, most: int = MOST_WORDS, least: int = LEAST_COUNT, covered: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The best phrases of two to ``most`` words of each ``lang``: its ``rank`` and what it follows from.

    ``docs`` has ``lang`` and ``text``.  A-Z count as a-z; a null language is ``und``, and null
    and empty texts have no words.  Phrases do not cross punctuation or line ends; each row
    counts, repeats included.  A phrase that occurs ``a`` times, at least ``least``, and whose
    parts before and after a cut occur ``l`` and ``r`` times has the ``score`` 1,000,000 a a /
    (l r), rounded down, at its worst cut.  It is left out if a longer phrase around it occurs
    at least ``covered`` percent as often.  ``n`` is the number of words of the language.
    """
    folder = run_folder(docs.sparkSession, "collocations")
    every = materialize(_word_counts(docs), f"{folder}/words")
    words = every.filter(F.col("n") >= least)
    levels = [words.select("symbol", "n")]
    for size in range(2, most + 1):
        frequent = _phrase_counts(docs, size, levels[0], levels[-1]).filter(F.col("n") >= least)
        levels.append(materialize(frequent, f"{folder}/phrases-{size}"))
    phrases, counts = reduce(DataFrame.union, levels[1:]), reduce(DataFrame.union, levels)

    count_of = lambda symbol, name: counts.select(F.col("symbol").alias(symbol), F.col("n").alias(name))
    cuts = materialize(_cuts(docs, most, phrases).join(count_of("symbol", "a"), "symbol"), f"{folder}/cuts")
    # A phrase around another one that is longer still occurs no more often than one a word longer.
    longer = cuts.filter("size > 2")
    inside = longer.filter("cut = 1").select(F.col("right").alias("symbol"), "a").union(longer.filter("cut = size - 1").select("left", "a"))
    around = inside.groupBy("symbol").agg(F.max("a").alias("around"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    parted = cuts.join(count_of("left", "l"), "left").join(count_of("right", "r"), "right")
    scored = parted.select("symbol", "cut", "a", "l", "r", "left", (exact("a") * exact("a")).alias("square"), (exact("l") * exact("r")).alias("product")).withColumn(
        "score", F.expr(f"cast(square * {SCALE} as decimal(38,0)) div product")
    )
    worst = scored.groupBy("symbol").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("at"), F.min(F.when(F.col("cut") == 1, F.col("left"))).alias("first"))
    kept = worst.join(around, "symbol", "left").filter(F.coalesce(F.col("around") * 100 < F.col("at.a") * covered, F.lit(True)))
    named = kept.join(every.select(F.col("symbol").alias("first"), "lang"), "first").select("lang", "symbol", "at.*")
    named = materialize(named, f"{folder}/scored")

    # Ties at the last place are told apart by their words, which are looked up for the chosen ones alone.
    order = [F.desc("score"), F.desc("a")]
    salted = Window.partitionBy("lang", F.pmod("symbol", F.lit(SALTS))).orderBy(*order)
    last = Window.partitionBy("lang").orderBy(*order)
    ahead = named.withColumn("place", F.row_number().over(salted)).filter(F.col("place") <= top)
    edge = ahead.withColumn("place", F.row_number().over(last)).filter(F.col("place") == top).select("lang", F.struct("score", "a").alias("edge"))
    chosen = named.join(F.broadcast(edge), "lang", "left").filter(F.coalesce(F.struct("score", "a") >= F.col("edge"), F.lit(True))).drop("edge")
    chosen = materialize(chosen, f"{folder}/chosen")
    totals = every.groupBy("lang").agg(F.sum("n").alias("n"))
    spelled = chosen.join(_spelled(docs, most, chosen), "symbol").join(totals, "lang")
    best = spelled.withColumn("rank", F.row_number().over(last.orderBy(*order, "phrase"))).filter(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language."""
    return collocations(read_table(spark, data_dir, "documents"))
