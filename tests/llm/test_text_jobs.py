"""Small made-up corpora with odd rows; expected results are computed by plain Python."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tidewell.llm import decontamination, line_templates, phrase_automata, quality_classifier, quality_rules, revisits, sketch_join, source_mix, sparse_suffixes, toxicity
from tidewell.llm.words import split_words

WORD = r"[^\x20\x09-\x0D]+"


def prose(rng, n):
    return " ".join(rng.choice("abcdefghij") + rng.choice(["ra", "ti", "mo", "su"]) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    shared, rows = prose(rng, 70), []
    for i in range(60):
        text = prose(rng, rng.randrange(30, 120))
        rows.append((i, text if i % 3 else f"{text}\n{shared} {prose(rng, 15)}"))
    base = prose(rng, 200).split()
    for i in range(60, 75):  # near copies
        copy = list(base)
        copy[rng.randrange(200)] = "changed"
        rows.append((i, " ".join(copy)))
    rows += [(75, None), (76, ""), (77, " \t\n"), (78, "one"), (79, "One"), (80, "a b c"), (81, "same " * 300), (82, rows[1][1]), (83, rows[1][1]), (84, prose(rng, 30_000))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, corpus):
    # Columns named like those the jobs make, and a null in every other column.
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 4}", None, i) for i, t in corpus], "doc_id long, text string, source string, lang string, size long").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def words(text):
    return re.findall(WORD, text or "")


def covered(corpus, size):
    seen, out = set(), {}
    for i, text in corpus:
        found = words(text)
        removed = [False] * len(found)
        for k in range(len(found) - size + 1):
            phrase = tuple(found[k : k + size])
            if phrase in seen:
                removed[k : k + size] = [True] * size
            seen.add(phrase)
        out[i] = (found, removed)
    return out


def test_phrase_automata_equal_brute_force(docs, corpus, empty):
    spans = phrase_automata.repeated_spans(docs)
    got = phrase_automata.cut_words(docs, spans, "n_words long, n_removed long, kept_sha256 string", phrase_automata._digest).collect()
    want = covered(corpus, 20)
    assert len(got) == len(corpus)
    for row in got:
        found, removed = want[row.doc_id]
        kept = " ".join(w for w, r in zip(found, removed) if not r)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(found), sum(removed), hashlib.sha256(kept.encode()).hexdigest())
    assert phrase_automata.repeated_spans(empty).count() == 0


def test_sparse_suffixes_remove_long_repeats_only(docs, corpus, empty):
    want = covered(corpus, 50)
    for row in sparse_suffixes.drop_repeated_passages(docs).collect():
        found, removed = want[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(found), sum(removed))
        assert row.kept == " ".join(w for w, r in zip(found, removed) if not r)
    assert sparse_suffixes.drop_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_repeated_rows_and_text_ids_change_no_passage(spark, kind):
    rng = random.Random(11)
    shared = prose(rng, 80)
    rows = [(i, f"{prose(rng, 30)} {shared if i % 2 else ''} {prose(rng, 30)}") for i in range(12)]
    single = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(f"cast(doc_id as {kind}) doc_id", "text")
    double = single.union(single).union(single.limit(3)).repartition(5)
    for job in (sparse_suffixes.drop_repeated_passages, lambda docs: phrase_automata.cut_words(docs, phrase_automata.repeated_spans(docs), "n_words long, n_removed long, kept_sha256 string", phrase_automata._digest)):
        once = {tuple(r) for r in job(single).collect()}
        assert {tuple(r) for r in job(double).collect()} == once and len(once) == 12
        assert sorted(r[2] for r in once) == [0] * 7 + [80] * 5


def test_sketch_join_equals_all_pairs(docs, corpus, empty):
    sets = {}
    for i, text in corpus:
        found = words((text or "").lower())
        sets[i] = {tuple(found[k : k + 4]) for k in range(len(found) - 3)} or ({tuple(found)} if found else set())
    least = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in sketch_join.near_duplicates(docs, 4, 85).collect()}
    assert got == {i: (len(sets[i]), least[i]) for i in sets}
    assert sketch_join.near_duplicates(empty).count() == 0


def test_quality_counts_equal_brute_force(spark, docs, corpus):
    for row in quality_rules.judge(docs, np.zeros(quality_rules.BUCKETS, np.float32)).collect():
        text = dict(corpus)[row.doc_id] or ""
        found = words(text)
        fives = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
        repeats = {j for k, five in enumerate(fives) if fives.count(five) > 1 for j in range(k, k + 5)} if len(found) < 1000 else set()
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), sum(map(len, found)), len(repeats))
        assert row.base_failed == (len(found) < 10 or 5 * len(repeats) > len(found)) and row.kept == (not row.base_failed)


def test_ratio_rejects_text_unlike_the_trusted(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice("abcdefgh") * 3 if i % 4 else rng.choice("stuvwxyz") * 3 for _ in range(300))) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = quality_rules.log_ratios(docs, docs.filter("doc_id % 4 = 1").select("doc_id"))
    kept = {r.doc_id for r in quality_rules.judge(docs, ratios).filter("ratio >= -0.12").collect()}
    assert kept == {i for i, _ in rows if i % 4}
    assert not quality_rules.log_ratios(docs, docs.limit(0).select("doc_id")).any()


def test_mix_meets_targets_and_reruns_agree(docs, corpus, empty):
    run = lambda: {r.doc_id: (r.source_size, r.target, r.taken, r.copies, r.source) for r in source_mix.mix_sources(docs).collect()}
    first = run()
    assert first == run() and len(first) == len(corpus)
    sizes = {i: len(words(t)) for i, t in corpus}
    assert all(taken == copies * sizes[i] and copies <= 3 for i, (_, _, taken, copies, _) in first.items())
    targets = {source: (size, target) for size, target, _, _, source in first.values()}
    assert sum(t for _, t in targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(target <= 3 * size + 1e-6 for size, target in targets.values())
    assert source_mix.mix_sources(empty).count() == 0


def test_documents_are_taken_as_often_as_their_chance(spark):
    # The same forty sizes in 600 sources; every other one is to give two thirds and four thirds of its words.
    sizes = [0, 1, 2, 3, 4000] + [7 * k for k in range(1, 36)]
    rows = [(s * 40 + i, f"{s:03}", "w " * n) for s in range(600) for i, n in enumerate(sizes)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), weights=(1, 2)).collect()
    for odd, share in ((0, 2 / 3), (1, 1 / 3)):
        taken = np.zeros(40)
        for r in mixed:
            if int(r.source) % 2 == odd:
                taken[r.doc_id % 40] += r.copies - odd
        digits = np.array([len(f"{n:b}") for n in sizes])
        low, high = 0.0, 1.0  # bisection for the scale that takes the wanted words on average
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if np.minimum(1, middle * digits) @ sizes < share * sum(sizes) else (low, middle)
        assert np.abs(taken / 300 - np.minimum(1, low * digits))[1:].max() < 0.15


def test_templates_drop_lines_of_many_documents_but_not_copies(spark, empty):
    rng = random.Random(9)
    prose = lambda rng, n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    rows = [(i, f"{prose(rng, 12)}\nPrinted on day {i} by the town press office\n{prose(rng, 12)}") for i in range(30)]
    copy = f"{prose(rng, 12)}\n{prose(rng, 12)}\n{prose(rng, 12)}"
    rows += [(i, copy) for i in range(30, 60)] + [(60, None), (61, "")]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].n_dropped for i in range(62)] == [0] + [1] * 29 + [0] * 32
    assert "town press" in got[0].text and "town press" not in got[5].text and got[40].text == copy and got[60].text is None
    assert line_templates.drop_recurring_lines(empty).count() == 0


def test_shared_block_is_dropped_from_documents_with_few_own_lines(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    blocks = ["\n\n".join(prose(9) for _ in range(15)) for _ in range(5)]
    rows = [(i, f"{blocks[i % 5]}\n" + "\n".join(prose(9) for _ in range(3))) for i in range(200)]
    base = [prose(20) for _ in range(8)]
    for i in range(200, 400):  # copies with one edited line each
        at, word = rng.randrange(8), rng.randrange(20)
        rows.append((i, "\n".join(" ".join(prose(1) if (k, j) == (at, word) else w for j, w in enumerate(line.split())) for k, line in enumerate(base))))
    got = {r.doc_id: r.n_dropped for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(400)] == [0] * 5 + [15] * 195 + [0] * 200


def test_repeats_and_copies_do_not_protect_recurring_lines(spark):
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    rows = [(i, "\nRead more\n".join(prose(9) for _ in range(9))) for i in range(30)]
    rows += [(i, f"{prose(9)}\nAll rights reserved\n{prose(9)}") for i in range(30, 60)]
    copy = f"{prose(9)}\nAll rights reserved\n{prose(9)}"
    rows += [(i, copy) for i in range(60, 300)]
    got = {r.doc_id: r.n_dropped for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(300)] == [7] + [8] * 29 + [0] + [1] * 269


def test_two_templates_with_the_same_beginning_are_both_dropped(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    forms = ["This page was last seen in %s by our readers", "This page was written by %s for the town paper"]
    rows = [(i, f"{prose(9)}\n{forms[i % 2] % prose(1)}\n{prose(9)}") for i in range(60)]
    got = {r.doc_id: r.n_dropped for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(60)] == [0, 0] + [1] * 58


def test_leaks_are_found_exact_and_edited(spark):
    rng = random.Random(4)
    letters = lambda n: " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    items = [(i, letters(35)) for i in range(20)] + [(20, None), (21, " ")]
    edited = lambda t: "".join("" if k % 40 == 20 else c for k, c in enumerate(t))
    rows = [(i, f"{letters(40)} {items[i][1] if i % 2 else edited(items[i][1])} {letters(40)}") for i in range(20)]
    rows += [(i, letters(100)) for i in range(20, 40)] + [(40, None), (41, "")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)}
    assert all(r.distance == 0 for r in found if r.doc_id % 2)


@pytest.mark.parametrize("size", [3, 8, 16, 40, 70, 99, 130, 200])
def test_edited_items_of_every_length_are_found(size):
    rng = random.Random(size)
    letters = lambda n: " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    items = [letters(60)[:size].strip().ljust(size, "x") for _ in range(60)]
    index = decontamination._Index([(i, t.encode()) for i, t in enumerate(items)])
    docs = []
    for item in items:
        copy = list(item)
        for _ in range(size // 10):
            copy[rng.randrange(len(copy))] = rng.choice("etaoinshrdlu")
        docs.append(f"{letters(20)} {''.join(copy)} {letters(20)}")
    found = {(text, item) for text, item, _, _ in index.leaks(split_words(pa.array(docs)))}
    assert sum((i, i) in found for i in range(60)) >= (60 if size < decontamination.SHORT_BYTES else 54)


def test_classifiers_separate_classes_and_score_odd_texts():
    rng = random.Random(2)
    insults = ["dolt", "numbskull", "blockhead", "nitwit"]  # made up for the test
    label = np.random.default_rng(1).integers(0, 2, 400)
    texts = [" ".join(rng.choice(insults) if y and rng.random() < 0.1 else rng.choice("abcdefgh") + rng.choice("aeiou") * 3 for _ in range(80)) for y in label]
    odd = pa.array([None, "", " \n", "x"])
    for module in (quality_classifier, toxicity):
        model = module.fit(pa.array(texts[:300]), label[:300])
        assert ((model.scores(pa.array(texts[300:])) >= 0.5) == label[300:]).mean() >= 0.9
        scores = model.scores(odd)
        assert ((scores >= 0) & (scores <= 1)).all() and scores[0] == scores[1] == scores[2]


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://www.a.test/x/", "2024-01-01 10:00:00", "response", {"ETag": "1", "Server": "s"}, "old"),
        (2, "https://a.test:443/x#top", "2024-01-03 10:00:00", "response", {"ETag": "2", "Server": "s"}, "new"),
        (3, "http://A.test/x", "2024-01-02 10:00:00", "revisit", {"etag": "1", "Server": "t", "Date": "d"}, None),
        (4, "http://a.test/x", "2024-01-04 10:00:00", "revisit", {"etag": "1"}, None),
        (5, "http://a.test/x", "2023-01-04 10:00:00", "revisit", {"etag": "1"}, None),
        (6, None, None, "revisit", None, None),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, captured_at string, kind string, headers map<string,string>, body string").selectExpr("record_id", "url", "timestamp(captured_at) captured_at", "kind", "headers", "body", "1 as page")
    got = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: (r.resolution, r.response_id, r.body) for i, r in got.items()} == {
        1: ("response", 1, "old"), 2: ("response", 2, "new"), 3: ("resolved", 1, "old"), 4: ("changed", 2, None), 5: ("missing", None, None), 6: ("missing", None, None),
    }
    assert got[3].headers == {"etag": "1", "server": "s", "date": "d"}
