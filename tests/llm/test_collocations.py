"""Collocations of made-up texts equal a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewell.llm import collocations


def brute_force(rows, most, least, covered, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, most + 1):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    hidden = {
        (p[0], *p[1:][i : i + size])
        for p, a in frequent.items() for size in range(2, len(p) - 1) for i in range(len(p) - size)
        if 100 * a >= covered * counts[(p[0], *p[1:][i : i + size])]
    }
    found = {}
    for (lang, *words), a in frequent.items():
        if (lang, *words) in hidden:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top], 1)
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    vocabulary = ["der", "Der", "zoo", "éa", "a", "b", "c", "d", "rare-one", "x\xa0y", "ß"] + [f"w{i}" for i in range(30)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    rows = []
    for i in range(300):
        words = rng.choices(vocabulary, weights, k=rng.randrange(60))
        rows.append((rng.choice(["en", "de", None, "und"]), "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", " : "]) for w in words)))
    return rows + [("en", None), ("fr", ""), (None, " .,"), ("en", "one two three " * 4000)] + [("en", "always the same words here")] * 40


@pytest.mark.parametrize("most,top", [(3, 2000), (3, 7), (4, 50), (2, 50)])
def test_equal_to_plain_counts(spark, rows, most, top):
    docs = spark.createDataFrame([(lang, text, 1, 2) for lang, text in rows], "lang string, text string, n int, symbol int").repartition(4)
    got = {tuple(r) for r in collocations.collocations(docs, most=most, top=top).collect()}
    assert got == brute_force(rows, most, 10, 50, top)


def test_words_that_name_languages(spark):
    rows = [("en", "el valle de la luna")] * 12 + [("de", "wir sind en route nach hause")] * 15
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    got = {tuple(r) for r in collocations.collocations(docs).collect()}
    assert got == brute_force(rows, 3, 10, 50, 2000)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(1)
    left = np.concatenate([rng.integers(0, 300, 400_000), rng.integers(0, collocations.RANKED, 1000)])
    right = np.concatenate([rng.integers(0, 300, 400_000), rng.integers(0, collocations.RANKED, 1000)])
    got = {(a, b): n for a, b, n in zip(*(x.tolist() for x in collocations.count_pairs(left, right)))}
    assert got == Counter(zip(left.tolist(), right.tolist()))
