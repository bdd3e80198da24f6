"""Search over made-up texts equals scoring every document against every item."""

import math
import random
import re
from collections import Counter

import pytest

from tidewell.llm import lexical_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, bag, sum(bag.values())) for i, bag in bags if bag]
    total, having = sum(n for _, _, n in bags), Counter(t for _, bag, _ in bags for t in bag)
    found = []
    for item, text in set(items):
        scores = []
        for doc, bag, n in bags:
            m = 75 + 25 * n * len(bags) // total
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * having[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text) if bag[t])
            if score:
                scores.append((-score, doc is None, doc or 0))
        found += [(item, rank, None if none else doc, -score) for rank, (score, none, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(7)
    vocabulary = [f"{a}{b}" for a in ("ka", "Ré", "mo", "x9", "文") for b in range(60)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, weights, k=rng.randrange(1, 150)))) for i in range(900)]
    return docs + [(900, None), (901, ""), (902, " .!"), (903, docs[3][1]), (904, docs[3][1]), (3, docs[3][1]), (None, docs[3][1]), (905, "ka0 " * 50_000)]


@pytest.fixture(scope="module")
def items(docs):
    rng = random.Random(8)
    items = [(i, " ".join((docs[rng.randrange(900)][1] + " ka0 KA0 unknown").split()[-25:])) for i in range(30)]
    return items + [(30, None), (31, "..."), (32, "nowhere"), (33, "ka0"), (33, "ka0"), (34, docs[3][1])]


@pytest.mark.parametrize("cells,most_terms", [(1 << 23, 1 << 14), (1 << 15, 1 << 14), (1 << 16, 600)])
def test_equal_to_scoring_everything(spark, docs, items, monkeypatch, cells, most_terms):
    monkeypatch.setattr(lexical_search, "SHARD_CELLS", cells)
    monkeypatch.setattr(lexical_search, "MOST_TERMS", most_terms)
    table = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    got = lexical_search.search(table, spark.createDataFrame(items, "item_id int, text string"), top=6).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(docs, items, 6)


def test_empty_tables(spark, docs, items):
    some = spark.createDataFrame(docs[:5], "doc_id long, text string")
    queries = spark.createDataFrame(items[:5], "item_id int, text string")
    assert lexical_search.search(some.limit(0), queries).count() == 0
    assert lexical_search.search(some, queries.limit(0)).count() == 0
