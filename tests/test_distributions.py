"""Reshaped next-word distributions equal plain Python over the model table."""

import os
from collections import defaultdict
from fractions import Fraction

import pytest

from tidewell.plans import decoding as plans


@pytest.fixture(scope="module")
def contexts(spark, data_root):
    model = defaultdict(list)
    for r in spark.read.parquet(os.path.join(data_root, "odd", "lm_transitions.parquet")).collect():
        model[r.context].append((r.token, r.prob))
    return {c: sorted(rows, key=lambda r: (-r[1], r[0])) for c, rows in model.items()}


def check(got, want):
    got = {(r.context, r.token): r.prob for r in got.collect()}
    assert got.keys() == want.keys()
    assert got == pytest.approx(want, rel=1e-9)


def shared(contexts):
    """Each context's values divided by their sum."""
    return {(c, token): p / sum(q for _, q in rows) for c, rows in contexts.items() for token, p in rows}


def test_temperature(spark, data_root, contexts):
    want = shared({c: [(token, p ** (1 / 0.7)) for token, p in rows] for c, rows in contexts.items()})
    check(plans.temperature_distribution(spark, os.path.join(data_root, "odd")), want)


def test_top_k(spark, data_root, contexts):
    assert max(map(len, contexts.values())) > 50
    check(plans.top_k_distribution(spark, os.path.join(data_root, "odd")), shared({c: rows[:50] for c, rows in contexts.items()}))


def test_top_p(spark, data_root, contexts):
    kept = {}
    for c, rows in contexts.items():
        exact = [Fraction(str(p)) for _, p in rows]
        kept[c] = [row for k, row in enumerate(rows) if sum(exact[:k]) <= Fraction("0.92") * sum(exact)]
    assert any(len(kept[c]) < len(contexts[c]) for c in contexts)
    check(plans.top_p_distribution(spark, os.path.join(data_root, "odd")), shared(kept))
