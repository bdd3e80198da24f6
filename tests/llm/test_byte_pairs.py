"""Tree-reduced encoding equals the tokenizer library on whole texts, and decodes to the same bytes."""

import hashlib
import os
import random

import pytest
import tiktoken

from tidewell.llm import byte_pairs

PIECES = ["a", "b", "e", "re", "'", "'re", "'s", " ", "  ", "\n", "\t", "!", "-", "1", "23", "é", "ß", "中", "文字", "　", "\x1c", "😀", "the", "tion", "<|endoftext|>"]


@pytest.fixture(scope="module")
def lines():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))


@pytest.fixture(scope="module")
def table(lines):
    return byte_pairs.BytePairs(lines)


@pytest.fixture(scope="module")
def whole(table):
    return tiktoken.Encoding("whole", pat_str=byte_pairs.PATTERN, mergeable_ranks=table._ranks, special_tokens={}).encode_ordinary


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    texts = ["".join(rng.choices(rng.sample(PIECES, rng.choice([2, 3, 5, len(PIECES)])), k=rng.randrange(200))) for _ in range(3000)]
    return texts + [c * 20_000 for c in ("a", "中文字", "-", " ", "'re", "word ")]


def test_equal_to_encoding_whole_texts(table, whole, texts, monkeypatch):
    monkeypatch.setattr(byte_pairs, "LEAF", 6)
    for text in texts:
        ids = table.encode(text)
        assert ids == whole(text)
        assert table.decode(ids).decode() == text


def test_joining_is_associative(table, texts):
    for a, b, c in zip(texts[::3], texts[1::3], texts[2::3]):
        a, b, c = map(table.encode, (a, b, c))
        assert table.join(table.join(a, b), c) == table.join(a, table.join(b, c))


def test_tables_with_odd_rows(spark, lines, whole, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts[-6:] + texts[:50])] + [(56, None, None), (57, "", "x"), (None, "no id", "x"), (1, "again", "x"), (1, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string").repartition(3)
    encoded = byte_pairs.encode_texts(docs, lines)
    assert sorted(map(tuple, encoded.collect()), key=repr) == sorted(((i, whole(t or "")) for i, t, _ in rows), key=repr)
    decoded = byte_pairs.decode_ids(encoded.selectExpr("doc_id", "if(size(ids) = 0, null, ids) ids"), lines).collect()
    assert sorted(((r.doc_id, bytes(r.decoded)) for r in decoded), key=repr) == sorted(((i, (t or "").encode()) for i, t, _ in rows), key=repr)
    assert byte_pairs.decode_ids(encoded.limit(0), lines).count() == 0
    assert byte_pairs.encode_texts(docs.limit(0), lines).count() == 0


def test_digests_of_a_table(spark, sf_small, whole):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()}
    got = byte_pairs.token_digests(spark, sf_small).collect()
    assert len(got) == len(docs)
    for row in got:
        ids = whole(docs[row.doc_id])
        digest = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), digest, hashlib.sha256(docs[row.doc_id].encode()).hexdigest())
