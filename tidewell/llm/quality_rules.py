"""Quality rules: counts over whole texts, and an n-gram likelihood ratio against trusted text.

Words and word pairs are hashed into buckets.  Two multinomials over the buckets are counted:
one over the trusted documents, one over the raw corpus.  A document's log-likelihood ratio
between the two, divided by its number of n-grams, says how much its wording belongs to the
trusted text; documents below a fixed threshold are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.words import Words, chunks, mix, range_hashes, split_words
from tidewell.sources.tables import read_table

BUCKETS = 1 << 16
MIN_RATIO = -0.12
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _ngrams(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every word and word pair."""
    owner, at = words.text_of_word(), words.windows(2)
    codes = np.concatenate([mix(hashes), mix(range_hashes(hashes, at, at + 2))])
    return np.concatenate([owner, owner[at]]), (codes % np.uint64(BUCKETS)).astype(np.int64)


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: whether an earlier one of the same text is equal, and whether any other is."""
    keys = mix(hashes + mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, other = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    earlier[order[1:][same]] = True
    other[order[1:][same]] = True
    other[order[:-1][same]] = True
    return earlier, other


def count_rules(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of each text, by name; a text without words has zeros."""
    texts, owner = len(words.first) - 1, words.text_of_word()
    in_text = lambda flags: np.add.reduceat(np.append(flags, 0), words.text_bounds[:-1]) * (np.diff(words.text_bounds) > 0)
    letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])  # continuation bytes don't begin a code point
    begin, end, line_owner = words.line_bounds()
    dup_line, _ = _repeats(line_owner, words.slice_hashes(begin, end))
    at = words.windows(REPEAT_WINDOW)
    _, again = _repeats(owner[at], range_hashes(hashes, at, at + REPEAT_WINDOW))
    edges = np.zeros(len(owner) + 1, dtype=np.int64)
    np.add.at(edges, at[again], 1)
    np.add.at(edges, at[again] + REPEAT_WINDOW, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(owner, letters[words.end] - letters[words.start], texts).astype(np.int64),
        "n_symbols": in_text(np.isin(words.data, _SYMBOLS).astype(np.int64)),
        "n_dup_lines": np.bincount(line_owner[dup_line], minlength=texts),
        "n_repeat_words": np.bincount(owner[covered], minlength=texts),
    }


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's probability in trusted documents and in all of ``docs``.

    ``trusted`` holds distinct ``doc_id``.  Every task sums its n-grams before anything is
    shuffled; the result has a fixed size.  Without trusted text all ratios are zero.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
        for batch in chunks(batches, "text"):
            words = split_words(batch.column("text"))
            owner, bucket = _ngrams(words, words.hashes())
            chosen = batch.column("trusted").is_valid().to_numpy(zero_copy_only=False)
            raw += np.bincount(bucket, minlength=BUCKETS)
            target += np.bincount(bucket[chosen[owner]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.record_batch([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], ["bucket", "raw", "target"])

    marked = docs.select("doc_id", "text").join(trusted.select("doc_id", F.lit(1).alias("trusted")).hint("shuffle_hash"), "doc_id", "left")
    counts = marked.select("text", "trusted").mapInArrow(count, "bucket long, raw long, target long")
    sums = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    raw, target = np.full(BUCKETS, 1e-3), np.zeros(BUCKETS)
    at = sums.column("bucket").to_numpy()
    raw[at] += sums.column("raw").to_numpy()
    target[at] += sums.column("target").to_numpy()
    if not target.any():
        return np.zeros(BUCKETS, dtype=np.float32)
    raw /= raw.sum()
    smoothed = (target + BUCKETS * raw) / (target.sum() + BUCKETS)  # rare n-grams lean to the raw corpus
    return np.log(smoothed / raw).astype(np.float32)


def _verdicts(texts: pa.Array, ratios: np.ndarray, least: float) -> dict[str, np.ndarray]:
    words = split_words(texts)
    hashes = words.hashes()
    counts = count_rules(words, hashes)
    owner, bucket = _ngrams(words, hashes)
    ratio = np.bincount(owner, ratios[bucket], len(texts)) / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
    return counts | {"ratio": ratio, "base_failed": failed, "kept": ~failed & (ratio >= least)}


def judge(docs: DataFrame, ratios: np.ndarray, least: float = MIN_RATIO) -> DataFrame:
    """``doc_id``, the counts, ``ratio``, ``base_failed`` and ``kept`` for every document.

    A document fails the base rules with fewer than 10 words, or if more than a fifth of its
    words lie in 5-word sequences that it repeats.  Null and empty texts fail them.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = _verdicts(batch.column("text"), ratios, least)
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, {counted}, ratio double, base_failed boolean, kept boolean")


def drop_rejected(docs: DataFrame, ratios: np.ndarray, least: float = MIN_RATIO) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, unchanged."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            yield batch.filter(pa.array(_verdicts(batch.column("text"), ratios, least)["kept"]))

    return docs.mapInArrow(apply, docs.schema)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled as good."""
    return labels.filter(F.col("quality") == 1).select("doc_id").distinct()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, with the documents labelled as good as trusted text."""
    docs = read_table(spark, data_dir, "documents")
    return judge(docs, log_ratios(docs, trusted_documents(read_table(spark, data_dir, "labels"))))
