"""Quality classifier: a linear model over n-gram indicators scaled by Naive Bayes ratios.

Every n-gram is present in a document or not.  The indicators are scaled by the log ratio of
their smoothed frequencies in good and bad documents, and a linear hinge-loss model is fitted
to the scaled indicators by dual coordinate descent.  N-grams are taken over the words
themselves and over their shapes (case, ending, symbols, repetition of the word before), so
that junk made of unseen words is recognised too.

The model is fitted on a bounded sample of labelled documents; scoring is one pass over whole
texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.logistic import curve, fit_curve
from tidewell.llm.words import Words, chunks, distinct, mix, range_hashes, split_words
from tidewell.sources.tables import read_table

BUCKETS = 1 << 18
MAX_PER_CLASS = 3_000
SHAPE_SIZES = (1, 3, 5)
WORD_SIZES = (1, 2)

# Byte classes: 0 other (digits and bytes of accented letters too), 1 a-z, 2 A-Z, 3 punctuation, 4 symbols.
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[97:123] = 1
_CLASS[65:91] = 2
_CLASS[np.frombuffer(b".,;:!?'\"()-", np.uint8)] = 3
_CLASS[np.frombuffer(b"#*$%&|<>=@^~_{}[]\\/+", np.uint8)] = 4


def _shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """One small code per word: classes of its first, second, last but one and last byte, and whether it repeats the word before."""
    if not len(words.start):
        return np.zeros(0, dtype=np.uint64)
    data, start, end = words.data, words.start, words.end
    again = np.zeros(len(start), dtype=np.int64)
    again[1:] = hashes[1:] == hashes[:-1]
    again[words.first[:-1][words.counts > 0]] = 0
    code = again
    for at in (start, np.minimum(start + 1, end - 1), np.maximum(end - 2, start), end - 1):
        code = code * 5 + _CLASS[data[at]]
    return code.astype(np.uint64) + np.uint64(1)


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram buckets of each text, as (position of the text, bucket), in order."""
    words = split_words(texts)
    hashes = words.hashes()
    owner = words.text_of_word()
    found = []
    for codes, sizes, salt in ((hashes, WORD_SIZES, 0), (_shapes(words, hashes), SHAPE_SIZES, 100)):
        for size in sizes:
            at = words.windows(size)
            grams = mix(range_hashes(codes, at, at + size) + np.uint64(size + salt))
            found.append(owner[at] * BUCKETS + (grams % np.uint64(BUCKETS)).astype(np.int64))
    keys, _ = distinct(np.concatenate(found))
    return keys // BUCKETS, keys % BUCKETS


@dataclass
class Model:
    """Weights of the n-grams present in a text, and the curve from its margin to a score."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text being good; texts without words get the bias alone."""
        row, bucket = indicators(texts)
        total = np.bincount(row, self.weights[bucket], len(texts))
        norm = np.sqrt(np.maximum(np.bincount(row, minlength=len(texts)), 1))
        return curve(total / norm + self.bias, self.slope, self.offset)


def _descend(rows: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, cost: np.ndarray, passes: int) -> np.ndarray:
    """Dual coordinate descent for the L2-regularized hinge loss; the last weight is the bias."""
    w = np.zeros(BUCKETS + 1)
    alpha = np.zeros(len(y))
    square = np.array([v @ v for v in values])
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(y)):
            slope = y[i] * (w[rows[i]] @ values[i]) - 1
            step = min(max(alpha[i] - slope / square[i], 0.0), cost[i]) - alpha[i]
            if step:
                alpha[i] += step
                w[rows[i]] += step * y[i] * values[i]
    return w


def fit(texts: pa.Array, good: np.ndarray, cost: float = 1.0, passes: int = 12) -> Model:
    """Fit on texts with 0/1 labels.  With one class only, every score is near that class.

    A fifth of the texts is held back to calibrate the scores.
    """
    good = np.asarray(good, dtype=np.int64)
    rows: list[np.ndarray] = []
    for piece in chunks(iter([pa.record_batch({"text": texts})]), "text"):
        row, bucket = indicators(piece.column("text"))
        rows += np.split(bucket.astype(np.int32), np.searchsorted(row, np.arange(1, piece.num_rows)))
    held = np.arange(len(rows)) % 5 == 4
    fitted, check = np.flatnonzero(~held), np.flatnonzero(held if held.any() else ~held)
    present = np.ones((2, BUCKETS))
    for i in fitted:
        present[good[i], rows[i]] += 1
    ratio = (np.log(present[1] / present[1].sum()) - np.log(present[0] / present[0].sum())).astype(np.float32)
    values = [np.append(ratio[r] / np.sqrt(max(len(r), 1)), np.float32(1)) for r in rows]
    rows = [np.append(r, np.int32(BUCKETS)) for r in rows]
    share = np.bincount(good[fitted], minlength=2) / len(fitted)
    balanced = cost * 0.5 / np.maximum(share, 1e-9)[good[fitted]]
    w = _descend([rows[i] for i in fitted], [values[i] for i in fitted], good[fitted] * 2.0 - 1, balanced, passes)
    slope, offset = fit_curve(np.array([w[rows[i]] @ values[i] for i in check]), good[check])
    return Model((w[:-1] * ratio).astype(np.float32), float(w[-1]), slope, offset)


def training_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, most: int) -> DataFrame:
    """Texts and 0/1 labels of at most ``most`` documents of each class, the same in every run.

    Documents for which ``held_out`` (over ``doc_id``) holds are left out, as are labels
    without a document.  A document labelled twice counts with its larger label.
    """
    known = labels.filter(F.col(label).isin(0, 1) & ~held_out).groupBy("doc_id").agg(F.max(label).alias("label"))
    picked = [known.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    ids = F.broadcast(picked[0].unionByName(picked[1]))  # at most 2 * most small rows
    return docs.select("doc_id", "text").join(ids, "doc_id").orderBy(F.xxhash64("doc_id", F.lit("order")), "doc_id").select("text", "label")


def score_quality(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for better texts) and ``predicted`` for every document.

    Null and empty texts are scored too, as texts without n-grams.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            scores = model.scores(batch.column("text"))
            predicted = pa.array((scores >= threshold).astype(np.int32))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores), predicted], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from a model fitted on two thirds of the labelled ones.

    ``held_out`` marks the third of the documents whose labels were never used.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    sample = training_sample(docs, read_table(spark, data_dir, "labels"), "quality", held_out, MAX_PER_CLASS).toArrow()
    model = fit(sample.column("text").combine_chunks(), sample.column("label").to_numpy())
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
