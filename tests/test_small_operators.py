"""Readers and small helpers: point files, design matrices, origin stripping, words."""

import os

from pyspark.sql import functions as F

from tidewell.functions.text import first_token, strip_white_space, words
from tidewell.operators import logs, regression
from tidewell.sources.tables import read_points


def test_read_points_round_trip(spark, scratch):
    folder = os.path.join(scratch, "points")
    os.makedirs(folder)
    # Made-up training points for the test, one of them malformed.
    with open(os.path.join(folder, "data.txt"), "w") as f:
        f.write("0.0;5.0\n1.5;6.0\nnot;a number\n")
    rows = read_points(spark, folder, sep=";").collect()
    assert [(r.x, r.y) for r in rows] == [(0.0, 5.0), (1.5, 6.0), (None, None)]


def test_design_matrix_prepends_one(spark):
    df = spark.createDataFrame([(2.0, 3.0)], "a double, b double")
    assert regression.design_matrix(df, ["a", "b"]).first().features == [1.0, 2.0, 3.0]


def test_strip_origin(spark):
    df = spark.createDataFrame([("http://h.test/x",), ("http://h.test",), ("/y",), ("HTTP://H.TEST/z",)], "path string")
    got = [r.path for r in logs.strip_origin(df, "http://h.test").collect()]
    assert got == ["/x", "/y", "HTTP://H.TEST/z"]


def test_text_helpers(spark):
    df = spark.createDataFrame([("　 Café, CAFÉ\tnaïve 42 x ",), (None,)], "s string")
    row = df.select(
        strip_white_space("s").alias("stripped"), first_token(strip_white_space("s")).alias("first"),
        words("s").alias("words"),
    ).collect()
    assert row[0].stripped == "Café, CAFÉ\tnaïve 42 x"
    assert row[0].first == "Café,"
    assert row[0].words == ["caf", "caf", "na", "ve", "x"]
    assert row[1].words == [] and row[1].stripped is None
    assert df.where(F.col("s").isNull()).count() == 1
