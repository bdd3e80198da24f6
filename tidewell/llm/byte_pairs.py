"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

Token lists form a monoid: the encoding of a text follows from those of its two halves.  A
text is halved until the parts are short, the parts are encoded, and neighbours are joined up
the tree.  To join two lists, the tokens around the seam are encoded again as one window, which
grows until the tokens outside it cannot change:

* The split pattern always parts a text between some characters, such as a letter and a space,
  whatever else the text holds.  Beyond such a place nothing changes.
* Within a run of letters, digits, marks or white space, a list of tokens is the encoding of
  its bytes exactly if each two neighbours are the encoding of theirs.  So a window may also
  end inside a run, at two tokens that stay as they are when encoded together.

A text without any such place is encoded again as a whole.  Decoding joins bytes up the tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tidewell.llm.words import chunks
from tidewell.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Matches of this pattern are encoded separately; it comes with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 2048
FIRST_REACH = 4

# White space as the pattern's \s means it.
_SPACES = frozenset("\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B))))


def _kind(c: str) -> str:
    """L for letters, N for digits, S for white space, O for all others."""
    if c in _SPACES:
        return "S"
    kind = unicodedata.category(c)[0]
    return kind if kind in "LN" else "O"


class BytePairs:
    """Encodes and decodes by a table of token ranks."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self._tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._ranks = ranks
        self.names = [str(rank) for rank in range(len(self._tokens))]
        self._encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._stay = lru_cache(1 << 16)(self._merge_apart)

    def _merge_apart(self, left: int, right: int) -> bool:
        """Whether two tokens are the encoding of their joined bytes."""
        data = self._tokens[left] + self._tokens[right]
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self._ranks.get(a + b, len(self._tokens)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self._tokens):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [self._tokens[left], self._tokens[right]]

    def _settled(self, before: str, after: str, left: int, right: int) -> bool:
        """Whether tokens on either side of a place keep to their side.

        ``before`` and ``after`` are the characters around it, ``left`` and ``right`` its tokens.
        """
        one, two = _kind(before[-1]), _kind(after[0])
        if one == two:  # an apostrophe close by may start a match of its own, like 're
            return "'" not in before[-2:] and after[0] != "'" and self._stay(left, right)
        return one != "S" and (two == "S" or before[-1] != "'")

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two texts put together, from the encoding of each."""
        reach = FIRST_REACH
        while left and right:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            reach *= 2
            try:
                text = b"".join([self._tokens[i] for i in left[a:] + right[:b]]).decode()
                before = b"".join([self._tokens[i] for i in left[max(0, a - 8) : a]]).decode(errors="ignore") if a else ""
                after = b"".join([self._tokens[i] for i in right[b : b + 8]]).decode(errors="ignore")
            except UnicodeDecodeError:  # the window would cut a character
                continue
            window = self._encode(text)
            if (not a or before and self._settled(before, text, left[a - 1], window[0])) and (b == len(right) or after and self._settled(text, after, window[-1], right[b])):
                return left[:a] + window + right[b:]
        return left or right

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, without special tokens."""
        if len(text) <= LEAF:
            return self._encode(text)
        half = len(text) // 2
        return self.join(self.encode(text[:half]), self.encode(text[half:]))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        if len(ids) <= LEAF:
            return b"".join([self._tokens[i] for i in ids])
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(2)
def _table(rank_lines: bytes) -> BytePairs:
    """One table for all tasks of a Python worker."""
    return BytePairs(rank_lines)


def read_ranks(path: str) -> bytes:
    """The lines of a rank file: a token in base 64 and its rank on each."""
    with open(path, "rb") as file:
        return file.read()


def _encoded(docs: DataFrame, rank_lines: bytes, schema: str, report: Callable[[BytePairs, list[list[int]]], dict[str, pa.Array]]) -> DataFrame:
    """``doc_id`` and what ``report`` makes of the token ids of each text."""
    lines = docs.sparkSession.sparkContext.broadcast(rank_lines)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(lines.value)
        for batch in chunks(batches, "text"):
            columns = report(table, [table.encode(text) for text in pc.fill_null(batch.column("text"), "").to_pylist()])
            yield pa.record_batch([batch.column("doc_id"), *columns.values()], ["doc_id", *columns])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, {schema}")


def encode_texts(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """``doc_id`` and token ``ids`` of every row of ``docs``; null and empty texts have none."""
    return _encoded(docs, rank_lines, "ids array<int>", lambda _, ids: {"ids": pa.array(ids, pa.list_(pa.int32()))})


def decode_ids(encoded: DataFrame, rank_lines: bytes) -> DataFrame:
    """``doc_id`` and the ``decoded`` bytes of every row of ``encoded``; null ``ids`` have none."""
    lines = encoded.sparkSession.sparkContext.broadcast(rank_lines)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(lines.value)
        for batch in batches:
            ids = batch.column("ids")
            bounds = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
            texts = [table.decode(part.tolist()) for part in np.split(ids.flatten().to_numpy(), bounds[:-1])]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts[: batch.num_rows], pa.binary())], ["doc_id", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, decoded binary")


def _digests(table: BytePairs, ids: list[list[int]]) -> dict[str, pa.Array]:
    name = table.names.__getitem__
    return {
        "n_tokens": pa.array(map(len, ids), pa.int64()),
        "ids_sha256": pa.array([hashlib.sha256(",".join(map(name, of_text)).encode()).hexdigest() for of_text in ids], pa.string()),
        "decoded_sha256": pa.array([hashlib.sha256(table.decode(of_text)).hexdigest() for of_text in ids], pa.string()),
    }


def token_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the bytes they decode to.

    ``rank_file`` is by default the one for many languages in the folder TOKENIZER_DIR.
    """
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return _encoded(read_table(spark, data_dir, "documents"), ranks, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)
