"""Decoding jobs against plain-Python brute-force versions and the worked example."""

import math
import os

import duckdb
import pytest

from tests import brute_force_decoders as ref
from tidewell.operators import decoding
from tidewell.plans import decoding as plans


def _rows(data_dir, sql):
    return duckdb.sql(sql.format(d=data_dir)).fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    model = ref.model_of(_rows(data_dir, "SELECT context, token, prob FROM '{d}/lm_transitions.parquet'"))
    prompts = {pid: ref.words(body) for pid, body in _rows(data_dir, "SELECT prompt_id, body FROM '{d}/prompts.parquet'")}
    return data_dir, model, prompts


def _decoded(df):
    return {(r.prompt_id, r.seq_no): (list(r.tokens), r.log_prob) for r in df.collect()}


def _same(got, want_tokens, want_lp):
    tokens, lp = got
    assert tokens == want_tokens
    assert lp == pytest.approx(want_lp, rel=1e-9, abs=1e-12)


def test_greedy(spark, tables):
    data_dir, model, prompts = tables
    got = _decoded(plans.greedy_decode(spark, data_dir))
    live = {p: w for p, w in prompts.items() if w}
    assert set(got) == {(p, 1) for p in live}
    for p, w in live.items():
        _same(got[(p, 1)], *ref.greedy(w, model))


def test_greedy_with_penalty(spark, tables):
    data_dir, model, prompts = tables
    got = _decoded(plans.greedy_decode_repetition_penalty(spark, data_dir))
    for p, w in prompts.items():
        if w:
            _same(got[(p, 1)], *ref.greedy(w, model, penalty=1.2))


@pytest.mark.parametrize("no_repeat", [0, 2])
def test_beam(spark, tables, no_repeat):
    data_dir, model, prompts = tables
    job = plans.n_best_beams if no_repeat else plans.beam_decode
    got = _decoded(job(spark, data_dir))
    for p, w in prompts.items():
        if not w:
            continue
        want = ref.beam(w, model, 5, 50, no_repeat)
        if no_repeat:
            assert len([k for k in got if k[0] == p]) == len(want)
            for rank, (toks, lp) in enumerate(want, start=1):
                _same(got[(p, rank)], toks, lp)
        else:
            _same(got[(p, 1)], *want[0])


def test_score_prompts(spark, tables):
    data_dir, model, prompts = tables
    got = {r.prompt_id: (r.n_words, r.log_prob) for r in plans.score_prompts(spark, data_dir).collect()}
    assert set(got) == set(prompts)
    for p, w in prompts.items():
        n, lp = got[p]
        assert n == len(w)
        want = ref.score(w, model)
        assert (lp is None) == (want is None)
        if want is not None:
            assert lp == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_candidate_rules(spark, tables):
    data_dir, model, prompts = tables
    plain = {(r.prompt_id, r.token): r.prob for r in plans.next_token_candidates(spark, data_dir).collect()}
    want = {(p, t): pr for p, w in prompts.items() if w for t, pr in model.get(w[-1], [])}
    assert plain == want
    blocked = {(r.prompt_id, r.token) for r in plans.no_repeat_ngram_candidates(spark, data_dir).collect()}
    assert blocked == {
        (p, t) for (p, t) in want if t not in {w[i + 1] for w in [prompts[p]] for i in range(len(w) - 1) if w[i] == w[-1]}
    }
    scored = {(r.prompt_id, r.token): r.score for r in plans.repetition_penalty_candidates(spark, data_dir).collect()}
    for (p, t), pr in want.items():
        factor = 1.2 if t in prompts[p] else 1.0
        assert scored[(p, t)] == pytest.approx(math.log(pr) * factor)
    short = {(r.prompt_id, r.token): r.prob for r in plans.min_length_candidates(spark, data_dir).collect()}
    for p, w in prompts.items():
        cands = {t: pr for (q, t), pr in want.items() if q == p}
        if len(w) < 5:
            cands.pop(ref.EOS, None)
            total = sum(cands.values())
            cands = {t: pr / total for t, pr in cands.items()}
        for t, pr in cands.items():
            assert short[(p, t)] == pytest.approx(pr)
        assert len([k for k in short if k[0] == p]) == len(cands)


def test_sampling_is_deterministic_and_allowed(spark, tables):
    data_dir, model, prompts = tables
    a = _decoded(plans.sample_decode_top_p(spark, data_dir))
    b = _decoded(plans.sample_decode_top_p(spark, data_dir))
    assert a == b
    many = _decoded(plans.sample_many(spark, data_dir))
    for (p, seq), (toks, lp) in list(a.items()) + list(many.items()):
        w = prompts[p]
        assert toks[: len(w)] == w and len(toks) <= max(50, len(w))
        allowed = {c: {t for t, _ in succ} for c, succ in model.items()}
        for prev, nxt in zip(toks[len(w) - 1:], toks[len(w):]):
            assert nxt in allowed[prev]
    assert {k[1] for k in many} == {1, 2, 3}


def test_worked_example(spark):
    model = spark.createDataFrame(
        [
            ("the", "nice", 0.5), ("the", "dog", 0.4), ("the", "car", 0.1),
            ("nice", "woman", 0.4), ("nice", "day", 0.35), ("nice", "view", 0.25),
            ("dog", "has", 0.9), ("dog", "sleeps", 0.1),
            ("car", "drives", 0.6), ("car", "stops", 0.4),
        ],
        "context string, token string, prob double",
    )
    prompts = spark.createDataFrame([(1, ["the"])], "prompt_id long, tokens array<string>")
    g = decoding.greedy_decode(prompts, model, max_length=3).first()
    assert list(g.tokens) == ["the", "nice", "woman"]
    assert math.exp(g.log_prob) == pytest.approx(0.2)
    beams = decoding.beam_decode(prompts, model, num_beams=2, max_length=3).orderBy("seq_no").collect()
    assert [list(b.tokens) for b in beams] == [["the", "dog", "has"], ["the", "nice", "woman"]]
    assert [math.exp(b.log_prob) for b in beams] == pytest.approx([0.36, 0.2])
    the = model.where("context = 'the'")
    t = {r.token: r.prob for r in decoding.apply_temperature(the, 0.5).collect()}
    assert t == pytest.approx({"nice": 0.595238, "dog": 0.380952, "car": 0.023810}, abs=1e-6)
    k = {r.token: r.prob for r in decoding.top_k_filter(the, 2).collect()}
    assert k == pytest.approx({"nice": 0.555556, "dog": 0.444444}, abs=1e-6)
    for p, n in [(0.45, 1), (0.5, 2), (0.92, 3)]:
        assert decoding.top_p_filter(the, p).count() == n


def test_next_token_table_matches_python(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    texts = _rows(data_dir, "SELECT DISTINCT text_id, lang, body FROM '{d}/corpus_texts.parquet'")
    counts = {}
    for _, lang, body in texts:
        if body is None or lang is None or lang.strip().lower() != "en":
            continue
        seq = [ref.BOS] + ref.words(body) + [ref.EOS]
        for pair in zip(seq, seq[1:]):
            counts[pair] = counts.get(pair, 0) + 1
    totals = {}
    for (c, _), n in counts.items():
        totals[c] = totals.get(c, 0) + n
    got = {(r.context, r.token): (r.n, r.prob) for r in plans.next_token_table(spark, data_dir).collect()}
    assert got.keys() == counts.keys()
    for key, n in counts.items():
        assert got[key][0] == n
        assert got[key][1] == pytest.approx(n / totals[key[0]])


def test_edge_prompts(spark):
    # Made-up prompts for the test: a 55-word prompt, an unknown last word, no words.
    model = spark.createDataFrame(
        [("a", "b", 0.6), ("a", "<eos>", 0.4), ("b", "a", 1.0)],
        "context string, token string, prob double",
    )
    long_prompt = ["a", "b"] * 27 + ["a"]
    prompts = spark.createDataFrame(
        [(1, long_prompt), (2, ["a", "zzz"]), (3, []), (4, ["b"])],
        "prompt_id long, tokens array<string>",
    )
    for decoded in (
        decoding.greedy_decode(prompts, model, max_length=50),
        decoding.beam_decode(prompts, model, num_beams=2, max_length=50).where("seq_no = 1"),
    ):
        got = {r.prompt_id: (list(r.tokens), r.log_prob) for r in decoded.collect()}
        assert set(got) == {1, 2, 4}
        assert got[1] == (long_prompt, 0.0)
        assert got[2] == (["a", "zzz"], 0.0)
        assert len(got[4][0]) == 50 or got[4][0][-1] in {"a", "b"}
    greedy = {r.prompt_id: list(r.tokens) for r in decoding.greedy_decode(prompts, model, max_length=5).collect()}
    assert greedy[4] == ["b", "a", "b", "a", "b"]
    no_repeat = decoding.beam_decode(prompts, model, num_beams=2, max_length=50, no_repeat_ngram=2)
    best = {r.prompt_id: (list(r.tokens), r.log_prob) for r in no_repeat.where("seq_no = 1").collect()}
    # "b a b" cannot go on: its only successor would repeat the pair (b, a), so it ends
    # as it stands and beats "b a" followed by the end marker.
    assert best[4][0] == ["b", "a", "b"]
    assert best[4][1] == pytest.approx(math.log(1.0) + math.log(0.6))
    assert ref.beam(["b"], {"a": [("b", 0.6), ("<eos>", 0.4)], "b": [("a", 1.0)]}, 2, 50, 2)[0][0] == ["b", "a", "b"]
