"""The corpus pipeline over made-up documents: what each stage drops, and that it keeps the rest."""

import random

import pytest

import corpus_pipeline


def prose(rng, n):
    return " ".join("".join(rng.choice(["ka", "re", "mo", "li", "tu", "so"]) for _ in range(rng.randrange(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(21)
    item = prose(rng, 30)
    texts = {i: prose(rng, 120) for i in range(60)}
    texts[60] = "too short"
    texts[61] = texts[3]  # exact copy
    texts[62] = " ".join(["other", *texts[4].split()[1:]])  # near copy
    texts[63] = f"{prose(rng, 60)} {item} {prose(rng, 60)}"  # holds a benchmark item
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()]
    rows += rows[5:8] + [(None, prose(rng, 120), "en", None, 1), (64, None, None, None, None), (65, "", "en", "s0", 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids[name] = sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.select("doc_id").collect())
    assert not {60, 64, 65} & set(ids["quality rules"]) and {61, 62, 63} <= set(ids["quality rules"])
    assert ids["line dedup"] == ids["quality rules"]
    assert ids["n-gram Jaccard join"] == sorted(set(ids["line dedup"]) - {61, 62})  # repeated rows became one
    assert ids["benchmark decontamination"] == [i for i in ids["n-gram Jaccard join"] if i != 63]


def test_whole_run_and_empty_tables(spark, folder, tmp_path):
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.filter("copies between 1 and 3").count() == mixed.count() > 0
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
