"""Toxicity by compression distance: which of two dictionaries compresses a text better?

Two zstandard dictionaries are built from labelled texts.  Both end with ordinary words, the
most frequent ones and those that look like toxic ones; the toxic dictionary also holds the
words that mark toxic documents.  A document is
cut into windows of a few words, each compressed with either dictionary.  Ordinary windows
come out equally long; the mean number of bytes saved by the toxic dictionary, calibrated on
labelled documents that built neither dictionary, gives the score.

Fitting takes a bounded sample of labelled documents; scoring is one pass over whole texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.logistic import curve, fit_curve
from tidewell.llm.quality_classifier import training_sample
from tidewell.llm.words import chunks
from tidewell.sources.tables import read_table

MAX_PER_CLASS = 4_000
WINDOW_WORDS = 6
TOXIC_BYTES = 4 << 10
ORDINARY_BYTES = 24 << 10
SIMILAR_BYTES = 48 << 10
MIN_DOCUMENTS = 5
MIN_SHARE = 0.005
MIN_LIFT = 2.5
THRESHOLD = 0.3
MIN_GAIN = 3

# Matches of under six bytes are left out: chance pieces of words would drown the signal.
_MATCH = 6
_PARAMETERS = dict(
    window_log=17, hash_log=16, chain_log=16, search_log=4, min_match=_MATCH, target_length=0, strategy=zstandard.STRATEGY_FAST,
    write_content_size=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
)
# The compressor begins no match in a window's last bytes, so each window ends with these known ones.
_TAIL = b" 0123456789abcdefghij "


def _windows(text: bytes) -> list[bytes]:
    words = text.split()
    return [b" " + b" ".join(words[i : i + WINDOW_WORDS]) + _TAIL for i in range(0, len(words), WINDOW_WORDS)]


def _fill(words: list[bytes], most: int) -> list[bytes]:
    """The first words that fit, last first: the nearer the end, the cheaper a match."""
    size = np.cumsum([len(w) + 1 for w in words]) if words else np.zeros(0)
    return words[: int(np.searchsorted(size, most))][::-1]


def _parts(word: bytes) -> list[bytes]:
    """Pieces of a word between blanks that are long enough to match."""
    word = b" " + word + b" "
    return [word[i : i + _MATCH] for i in range(len(word) - _MATCH + 1)]


@dataclass
class Model:
    """Contents of both dictionaries, and the curve from bytes saved per window to a score."""

    ordinary: bytes
    toxic: bytes
    slope: float = 1.0
    offset: float = 0.0

    def saved(self, texts: pa.Array) -> np.ndarray:
        """Mean bytes per window that the toxic dictionary saves; 0 for texts without words.

        Savings of one or two bytes are chance and count as none.
        """
        windows = [_windows(t) for t in pc.fill_null(texts, "").cast(pa.binary()).to_pylist()]
        flat = [w for of_text in windows for w in of_text]
        if not flat:
            return np.zeros(len(texts))
        lengths = []
        for content in (self.ordinary, self.toxic):
            parameters = zstandard.ZstdCompressionParameters(**_PARAMETERS)
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=parameters)
            packed = zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary).multi_compress_to_buffer(flat)
            lengths.append(np.fromiter((len(packed[i]) for i in range(len(packed))), np.int64, len(packed)))
        counts = np.array([len(w) for w in windows])
        owner = np.repeat(np.arange(len(windows)), counts)
        gain = lengths[0] - lengths[1]
        return np.bincount(owner, np.where(gain >= MIN_GAIN, gain, 0), len(windows)) / np.maximum(counts, 1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return curve(np.sqrt(np.maximum(self.saved(texts), 0)), self.slope, self.offset)


def fit(texts: pa.Array, toxic: np.ndarray, toxic_share: float | None = None) -> Model:
    """Build both dictionaries from half of the texts and calibrate on the others.

    ``toxic_share`` is the share of toxic documents to expect, by default that of ``toxic``.
    """
    toxic = np.asarray(toxic, dtype=np.int64)
    builds = np.arange(len(texts)) % 2 == 0
    seen = (Counter(), Counter())
    for text, label in zip(texts.filter(pa.array(builds)).cast(pa.binary()), toxic[builds]):
        seen[label].update(set((text.as_py() or b"").split()))
    sizes = [int((toxic[builds] == k).sum()) + 1 for k in (0, 1)]
    lift = {w: np.log((n + 0.3) / sizes[1]) - np.log((seen[0][w] + 0.3) / sizes[0]) for w, n in seen[1].items() if n >= max(MIN_DOCUMENTS, MIN_SHARE * sizes[1])}
    marks = sorted((w for w, x in lift.items() if x > MIN_LIFT), key=lambda w: (-lift[w] * np.sqrt(seen[1][w]), w))
    marked = set(marks)
    common = [w for w, _ in sorted(seen[0].items(), key=lambda x: (-x[1], x[0])) if w not in marked]
    marks = _fill(marks, TOXIC_BYTES)
    parts = {p for w in marks for p in _parts(w)}
    similar = [w for w in common if not parts.isdisjoint(_parts(w))]
    ordinary = b" " + b" ".join(_fill(similar, SIMILAR_BYTES) + _fill(common, ORDINARY_BYTES)) + _TAIL
    marking = b" " + b" ".join(marks)
    # Blank filling keeps the shared words at the same distance, so that they cost the same in both.
    model = Model(b"\n" * len(marking) + ordinary, marking + ordinary)
    rest = pa.array(~builds if (~builds).any() else builds)
    label = toxic[rest.to_numpy(zero_copy_only=False)]
    share = toxic.mean()
    expected = share if toxic_share is None else toxic_share
    weight = np.where(label == 1, expected / max(share, 1e-9), (1 - expected) / max(1 - share, 1e-9))
    model.slope, model.offset = fit_curve(np.sqrt(np.maximum(model.saved(texts.filter(rest)), 0)), label, weight)
    return model


def score_toxicity(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for toxic texts) and ``predicted`` for every document.

    Null and empty texts save nothing and get the lowest score.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            scores = model.scores(batch.column("text"))
            predicted = pa.array((scores >= threshold).astype(np.int32))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores), predicted], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model fitted on three quarters of the labelled ones.

    ``held_out`` marks the quarter of the documents whose labels were never used.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_table(spark, data_dir, "labels")
    sample = training_sample(docs, labels, "toxic", held_out, MAX_PER_CLASS).toArrow()
    share = labels.filter(F.col("toxic").isin(0, 1) & ~held_out).agg(F.avg("toxic")).first()[0]
    model = fit(sample.column("text").combine_chunks(), sample.column("label").to_numpy(), share)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
