"""Regression jobs against DuckDB, NumPy and small worked examples."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidewell.operators import descent, regression
from tidewell.plans import regression as plans

CASES = [
    (plans.candidate_model_errors, plans.CANDIDATE_MODEL_ERRORS_SQL, ["model_id"]),
    (plans.best_candidate_model, plans.BEST_CANDIDATE_MODEL_SQL, ["model_id"]),
    (plans.candidate_predictions, plans.CANDIDATE_PREDICTIONS_SQL, ["point_id", "model_id"]),
    (plans.candidate_endpoints, plans.CANDIDATE_ENDPOINTS_SQL, ["model_id"]),
    (plans.model_cost, plans.MODEL_COST_SQL, ["model_id"]),
    (plans.cost_gradient, plans.COST_GRADIENT_SQL, ["model_id"]),
    (plans.cost_surface, plans.COST_SURFACE_SQL, ["theta0", "theta1"]),
    (plans.least_squares_fit, plans.LEAST_SQUARES_FIT_SQL, []),
    (plans.least_squares_predictions, plans.LEAST_SQUARES_PREDICTIONS_SQL, ["point_id"]),
    (plans.fitted_line_endpoints, plans.FITTED_LINE_ENDPOINTS_SQL, []),
    (plans.standardize_points, plans.STANDARDIZE_POINTS_SQL, []),
    (plans.destandardize_points, plans.DESTANDARDIZE_POINTS_SQL, []),
    (plans.batch_gradient_descent, plans.BATCH_GRADIENT_DESCENT_SQL, ["iteration"]),
    (plans.batch_descent_short_run, plans.BATCH_DESCENT_SHORT_RUN_SQL, ["iteration"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regression_job_matches_duckdb(spark, data_root, job, sql, keys, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, keys, rel=1e-7, abs_tol=1e-7)


def _examples(data_dir):
    path = os.path.join(data_dir, "training_points.parquet")
    rows = duckdb.sql(
        f"SELECT x, y FROM '{path}' WHERE x IS NOT NULL AND y IS NOT NULL"
    ).fetchall()
    return np.array(rows, dtype=float)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_polynomial_fit_matches_numpy(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    xy = _examples(data_dir)
    design = np.column_stack([np.ones(len(xy)), xy[:, 0], xy[:, 0] ** 2])
    want, *_ = np.linalg.lstsq(design, xy[:, 1], rcond=None)
    got = plans.polynomial_fit(spark, data_dir).first()
    assert np.allclose([got.theta0, got.theta1, got.theta2], want, rtol=1e-7, atol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_polynomial_predictions_match_numpy(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    xy = _examples(data_dir)
    design = np.column_stack([np.ones(len(xy)), xy[:, 0], xy[:, 0] ** 2])
    theta, *_ = np.linalg.lstsq(design, xy[:, 1], rcond=None)
    path = os.path.join(data_dir, "training_points.parquet")
    points = duckdb.sql(f"SELECT DISTINCT point_id, x, y FROM '{path}' WHERE x IS NOT NULL").fetchall()
    got = {r.point_id: r for r in plans.polynomial_predictions(spark, data_dir).collect()}
    assert len(got) == len(points)
    for pid, x, y in points:
        want = theta[0] + theta[1] * x + theta[2] * x * x
        assert got[pid].prediction == pytest.approx(want, rel=1e-7, abs=1e-7)
        if y is None:
            assert got[pid].residual is None
        else:
            assert got[pid].residual == pytest.approx(y - want, rel=1e-6, abs=1e-6)


def test_worked_example(spark):
    # Four points on y = 5 + x^2 at x = 0..3.
    pts = spark.createDataFrame(
        [(1, 0.0, 5.0), (2, 1.0, 6.0), (3, 2.0, 9.0), (4, 3.0, 14.0), (5, None, 1.0)],
        "point_id long, x double, y double",
    )
    models = spark.createDataFrame(
        [(1, 3.0, 3.5, None), (2, 5.0, 2.5, None), (3, 4.0, 3.0, None), (4, None, 1.0, None), (5, 1.0, 1.0, 2.0)],
        "model_id int, theta0 double, theta1 double, theta2 double",
    )
    mo = regression.line_moments(pts)
    sse = {r.model_id: r.sse for r in regression.squared_error(mo, models).collect()}
    assert sse == pytest.approx({1: 5.5, 2: 5.5, 3: 4.0})
    assert regression.best_model(mo, models).first().model_id == 3
    assert regression.fit_line(pts) == pytest.approx((4.0, 3.0))
    assert regression.fit_polynomial(pts, "x", "y", 2) == pytest.approx([5.0, 0.0, 1.0], abs=1e-9)
    cost = {r.model_id: r.cost for r in regression.cost(mo, models).collect()}
    assert cost[3] == pytest.approx(0.5)
    zero = spark.createDataFrame([(9, 0.0, 0.0, None)], "model_id int, theta0 double, theta1 double, theta2 double")
    assert regression.cost(mo, zero).first().cost == pytest.approx(42.25)
    g = regression.gradient(mo, zero).first()
    assert (g.grad0, g.grad1) == pytest.approx((-8.5, -16.5))
    scaled, scaling = regression.standardize(pts)
    assert (scaling.mean_x, scaling.sd_x) == pytest.approx((1.5, 1.118034), abs=1e-6)
    back = regression.destandardize(scaled, scaling).orderBy("point_id").collect()
    assert [v for r in back for v in (r.x, r.y)] == pytest.approx([0, 5, 1, 6, 2, 9, 3, 14])


def test_rank_deficient_fits_fail(spark):
    flat = spark.createDataFrame([(1, 2.0, 1.0), (2, 2.0, 3.0)], "point_id long, x double, y double")
    with pytest.raises(regression.RankDeficientError):
        regression.fit_line(flat)
    two = spark.createDataFrame(
        [(1, 1.0, 1.0), (2, 2.0, 3.0), (3, 1.0, 2.0)], "point_id long, x double, y double"
    )
    with pytest.raises(regression.RankDeficientError):
        regression.fit_polynomial(two, "x", "y", 2)


def test_descent_converges_to_least_squares(spark, sf_medium):
    fit = plans.least_squares_fit(spark, sf_medium).first()
    line = plans.descent_fit_original_units(spark, sf_medium).first()
    assert line.intercept == pytest.approx(fit.theta0, rel=1e-6)
    assert line.slope == pytest.approx(fit.theta1, rel=1e-6)
    history = plans.batch_gradient_descent(spark, sf_medium).orderBy("iteration").collect()
    costs = [r.cost for r in history]
    assert all(b <= a + 1e-15 for a, b in zip(costs, costs[1:]))


def test_learning_rate_sweep_flags_divergence(spark, sf_medium):
    rows = {(r.alpha, r.max_iter): r for r in plans.learning_rate_sweep(spark, sf_medium).collect()}
    assert len(rows) == 15
    assert rows[(2.5, 1000)].diverged and not rows[(0.1, 1000)].diverged
    assert rows[(0.001, 5)].cost > rows[(0.1, 1000)].cost


def test_stochastic_and_minibatch_reduce_cost(spark, sf_medium):
    best = plans.batch_gradient_descent(spark, sf_medium).orderBy("iteration").collect()[-1].cost
    for job in (plans.stochastic_gradient_descent, plans.minibatch_gradient_descent):
        h = job(spark, sf_medium).orderBy("iteration").collect()
        assert len(h) == 1001 and h[0].iteration == 0
        assert best <= h[-1].cost < min(h[0].cost, 1.1 * best)
    curves = plans.compare_descent_variants(spark, sf_medium)
    assert {r.variant for r in curves.select("variant").distinct().collect()} == {
        "batch", "stochastic", "minibatch"
    }


def test_descent_history_is_independent_of_partitioning(spark, sf_medium):
    scaled, sm = plans._scaled(spark, sf_medium)
    a = descent.stochastic_descent(scaled, sm, (0.0, 0.0), 0.1, 50, shard_size=2000)
    b = descent.stochastic_descent(scaled.repartition(7), sm, (0.0, 0.0), 0.1, 50, shard_size=2000)
    assert _flat(a) == pytest.approx(_flat(b))
    c = descent.minibatch_descent(scaled.repartition(3), sm, (0.0, 0.0), 0.1, 50)
    d = descent.minibatch_descent(scaled, sm, (0.0, 0.0), 0.1, 50)
    assert _flat(c) == pytest.approx(_flat(d))


def test_copies_of_one_example_spread_over_shards(spark):
    # One example repeated 10,000 times next to two others: every copy is walked once.
    rows = [(1, 0.5, 1.0)] * 10_000 + [(2, -1.0, -1.0), (3, 1.0, 0.0)]
    scaled = spark.createDataFrame(rows, "point_id long, x_std double, y_std double")
    spread = descent.spread_copies(scaled, 0, 10, "point_id", ["x_std", "y_std"])
    assert spread.count() == 10_002
    sizes = [r["count"] for r in spread.groupBy("_shard").count().collect()]
    assert max(sizes) < 2_000


def _flat(history):
    return [v for row in history for v in row]


def test_predictions_of_all_valid_models(spark):
    pts = spark.createDataFrame([(1, 0.0), (2, 2.0)], "point_id long, x double")
    models = spark.createDataFrame(
        [(1, 1.0, 2.0, None), (2, 0.0, -1.0, None), (3, None, 1.0, None)],
        "model_id int, theta0 double, theta1 double, theta2 double",
    )
    product = {(r.point_id, r.model_id): r.prediction for r in regression.predict_all(pts, models).collect()}
    assert product == {(1, 1): 1.0, (2, 1): 5.0, (1, 2): 0.0, (2, 2): -2.0}


def test_quadratic_far_from_zero(spark):
    df = spark.range(100).selectExpr("1e6D + id as x", "cast(id * id as double) as y")
    assert np.allclose(regression.fit_polynomial(df, "x", "y"), [1e12, -2e6, 1.0], rtol=1e-6)
    with pytest.raises(regression.RankDeficientError):
        regression.fit_polynomial(df.where("x < 1e6D + 2"), "x", "y")


def _features(data_dir):
    path = os.path.join(data_dir, "training_examples.parquet")
    frame = duckdb.sql(f"SELECT example_id, x1, x2, x3, x4, x5, y FROM '{path}'").df()
    return frame.dropna().to_numpy(dtype=float)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_multifeature_jobs_match_numpy(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = _features(data_dir)
    z = (rows[:, 1:] - rows[:, 1:].mean(axis=0)) / rows[:, 1:].std(axis=0)
    design, y = np.column_stack([np.ones(len(z)), z[:, :5]]), z[:, 5]
    best, *_ = np.linalg.lstsq(design, y, rcond=None)
    want = dict(zip(rows[:, 0], (y - design @ best) * rows[:, 6].std()))
    got = {r.example_id: r.residual for r in plans.multifeature_predictions(spark, data_dir).collect() if r.residual is not None}
    assert got == pytest.approx(want, rel=1e-5, abs=1e-5)

    theta = np.zeros(6)
    history = {r.iteration: r for r in plans.multifeature_descent(spark, data_dir).collect()}
    assert len(history) == 1001
    for it in range(1001):
        error = design @ theta - y
        if it in (0, 1, 10, 1000):
            assert np.allclose(history[it].theta, theta, atol=1e-6)
            assert history[it].cost == pytest.approx(error @ error / (2 * len(y)), abs=1e-6)
        theta = theta - 0.1 * design.T @ error / len(y)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_holdout_costs_match_numpy(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    table = spark.read.parquet(f"{data_dir}/training_examples.parquet").dropna(subset=[*plans.FEATURES, "y"])
    rows = table.select("example_id", *plans.FEATURES, "y").toPandas().to_numpy(dtype=float)
    held_out = rows[:, 0] % 5 == 0
    mean, sd = rows[~held_out, 1:].mean(axis=0), rows[~held_out, 1:].std(axis=0)
    z = np.column_stack([np.ones(len(rows)), (rows[:, 1:] - mean) / sd])
    got = plans.multifeature_holdout_costs(spark, data_dir, f"{scratch}/tables").orderBy("iteration").collect()
    theta = np.zeros(6)
    for r in got:
        error = z[:, :6] @ theta - z[:, 6]
        assert (r.train_cost, r.test_cost) == pytest.approx(((error[~held_out] ** 2).mean() / 2, (error[held_out] ** 2).mean() / 2), abs=1e-8)
        last, theta = theta, theta - 0.1 * z[~held_out, :6].T @ error[~held_out] / (~held_out).sum()
    assert len(got) == 1001
    assert np.allclose(spark.read.parquet(f"{scratch}/tables/parameters").first().theta, last, atol=1e-8)
    assert {r.name: r.mean for r in spark.read.parquet(f"{scratch}/tables/scaling").collect()} == pytest.approx(dict(zip([*plans.FEATURES, "y"], mean)))


def test_holdout_costs_without_held_out_examples(spark, sf_small, scratch):
    table = spark.read.parquet(f"{sf_small}/training_examples.parquet")
    table.where("example_id % 5 <> 0").write.parquet(f"{scratch}/training_examples.parquet")
    assert plans.multifeature_holdout_costs(spark, scratch).where("test_cost is null and train_cost is not null").count() == 1001


def test_shards_walk_like_single_updates():
    rng = np.random.default_rng(2)
    sizes, start = np.array([5, 1, 9]), np.array([0.5, -1.0, 2.0])
    design, label = np.column_stack([np.ones(15), rng.normal(size=(15, 2))]), rng.normal(size=15)
    found = descent.walk_shards(design, label, sizes, start, 0.1, 4)
    for shard, (first, n) in enumerate(zip([0, 5, 6], sizes)):
        theta, path = start, [start]
        for z, y in zip(design[first : first + n], label[first : first + n]):
            theta = theta - 0.1 * (theta @ z - y) * z
            path.append(theta)
        assert np.allclose(found[:, shard], [path[round(k * n / 4)] for k in range(5)])


def test_stochastic_descent_in_two_features(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(20_000, 2))
    rows = [(i, *map(float, z), float(1 + z @ [2, -3])) for i, z in enumerate(x)]
    table = spark.createDataFrame(rows, "point_id long, a double, b double, y double")

    class Cost:
        m = len(rows)
        cost = staticmethod(lambda *theta: 0.0)

    last = descent.stochastic_descent(table, Cost, (0.0, 0.0, 0.0), 0.05, 1000, features=("a", "b"), label="y")[-1]
    assert last[1:4] == pytest.approx([1, 2, -3], abs=1e-6)


@pytest.mark.parametrize("batch_size,copies", [(256, 1), (7, 1), (100, 5000), (10**6, 3)])
def test_batches_differ_by_at_most_one_row(spark, monkeypatch, batch_size, copies):
    monkeypatch.setattr(descent, "NUMBERED_TOGETHER", 500)
    table = spark.range(3001).selectExpr("id % 2900 as a").union(spark.range(copies).selectExpr("0L as a"))
    m = table.count()
    batches = -(-m // batch_size)
    dealt = descent.number_batches(table, ["a"], m, batches)
    sizes = [r.n for r in dealt.groupBy("batch").agg(F.sum("copies").alias("n")).collect()]
    assert len(sizes) == batches and sum(sizes) == m and max(sizes) - min(sizes) <= 1
    assert {tuple(r) for r in dealt.groupBy("a").agg(F.sum("copies")).collect()} == {tuple(r) for r in table.groupBy("a").count().collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_multifeature_minibatches_match_numpy(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    table = spark.read.parquet(f"{data_dir}/training_examples.parquet").dropna(subset=[*plans.FEATURES, "y"])
    z = table.select(*plans.FEATURES, "y").toPandas().to_numpy(dtype=float)
    mean, sd = z.mean(axis=0), z.std(axis=0)
    z = (z - mean) / sd
    design, y = np.column_stack([np.ones(len(z)), z[:, :5]]), z[:, 5]
    cost = lambda theta: ((design @ theta - y) ** 2).mean() / 2
    got = plans.multifeature_minibatch_descent(spark, data_dir).orderBy("pass_no").collect()
    batches = -(-len(z) // 256)
    assert [r.updates for r in got] == [batches * k for k in range(-(-1000 // batches) + 1)]
    assert all(r.cost == pytest.approx(cost(np.array(r.theta)), abs=1e-8) for r in got)
    assert got[-1].cost - cost(np.linalg.lstsq(design, y, rcond=None)[0]) < 0.01

    # One pass equals updating batch by batch.
    scaled = spark.createDataFrame([tuple(map(float, r)) for r in z], "a double, b double, c double, d double, e double, y double")
    names = scaled.columns
    dealt = descent.number_batches(scaled, names, len(z), batches)
    theta, rows = np.zeros(6), dealt.toPandas().to_numpy(dtype=float)
    for batch in range(batches):
        part = rows[rows[:, 0] == batch]
        part = np.repeat(part, part[:, -1].astype(int), axis=0)
        d = np.column_stack([np.ones(len(part)), part[:, 1:6]])
        theta = theta - 0.1 * d.T @ (d @ theta - part[:, 6]) / len(part)
    whole = descent.pass_map(dealt, names[:5], "y", batches, 0.1) @ np.append(np.zeros(6), 1.0)
    assert np.allclose(whole[:6], theta, atol=1e-10)


@pytest.mark.parametrize("folder,move", [("sf0.01", 0.0), ("odd", 0.0), ("odd", 1e6)])
def test_degree_selection_matches_numpy(spark, data_root, scratch, folder, move):
    points = spark.read.parquet(os.path.join(data_root, folder, "training_points.parquet"))
    points.withColumn("x", F.col("x") + move).write.parquet(f"{scratch}/training_points.parquet")
    frame = points.dropna(subset=["x", "y"]).toPandas()
    x, y, fold = frame["x"].to_numpy(), frame["y"].to_numpy(), frame["point_id"].to_numpy() % 5
    got = plans.polynomial_degree_selection(spark, scratch).orderBy("degree").collect()
    half_mean = lambda e: e @ e / (2 * len(x))
    for row in got:
        fit = lambda keep: np.polynomial.Legendre.fit(x[keep], y[keep], row.degree)
        left_out = np.concatenate([fit(fold != k)(x[fold == k]) - y[fold == k] for k in range(5)])
        assert row.fit_cost == pytest.approx(half_mean(fit(fold >= 0)(x) - y), rel=1e-8)
        assert row.cv_cost == pytest.approx(half_mean(left_out), rel=1e-8)
    assert [r.best for r in got] == [r.cv_cost == min(q.cv_cost for q in got) for r in got]


def test_degree_selection_needs_enough_values(spark):
    table = spark.range(50).selectExpr("id point_id", "double(id % 5) x", "double(id) y")
    with pytest.raises(regression.RankDeficientError):
        regression.polynomial_costs(table, "x", "y", F.pmod("point_id", F.lit(5)).cast("int"), 5, range(1, 6))


def test_standardization_statistics_go_where_asked(spark, sf_small, scratch):
    scaled = plans.standardize_points(spark, sf_small, f"{scratch}/statistics")
    kept = spark.read.parquet(f"{scratch}/statistics").first()
    back = scaled.select((F.col("x_std") * kept.sd_x + kept.mean_x).alias("x"))
    points = spark.read.parquet(f"{sf_small}/training_points.parquet").dropna(subset=["x", "y"])
    assert sorted(r.x for r in back.collect()) == pytest.approx(sorted(r.x for r in points.collect()))
