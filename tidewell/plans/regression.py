"""Jobs over ``training_points`` (point_id, x, y) and ``candidate_models``.

An example is a training row with non-null x and y; repeated rows each count.  Every job
scans the training table once for its moments; everything after that is arithmetic on a
handful of numbers or a projection of the (small) model table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import descent, regression
from tidewell.session import materialize, run_folder
from tidewell.sources.tables import read_table

# Grid of the cost surface: 81 values from -4 in steps of 0.1 on each axis.
GRID_LOW, GRID_STEP, GRID_SIZE = -4.0, 0.1, 81
# Batch descent: start, learning rate and iteration count.
DESCENT_START, DESCENT_ALPHA, DESCENT_ITERATIONS = (0.0, 0.0), 0.1, 1000
# Short run to watch the first moves.
SHORT_START, SHORT_ITERATIONS = (3.0, 3.0), 5
# Learning-rate sweep settings.
SWEEP_ALPHAS = [0.001, 0.01, 0.1, 1.0, 2.5]
SWEEP_ITERATIONS = [5, 50, 1000]
# Start of the side-by-side comparison of the three descent variants.
COMPARE_START = (-3.0, 2.0)
# Seed of the example order in stochastic and mini-batch descent.
DESCENT_SEED = 0
# Features of ``training_examples``.
FEATURES = ["x1", "x2", "x3", "x4", "x5"]


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_points").select("point_id", "x", "y")


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_models")


def _moments(spark: SparkSession, data_dir: str) -> regression.LineMoments:
    return regression.line_moments(_points(spark, data_dir))


def candidate_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain sum of squared errors of each valid candidate line."""
    return regression.squared_error(_moments(spark, data_dir), _models(spark, data_dir))


def best_candidate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid candidate with the least squared error (smaller model_id on ties)."""
    return regression.best_model(_moments(spark, data_dir), _models(spark, data_dir))


def candidate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction of every distinct point with an x under every valid candidate."""
    points = (
        _points(spark, data_dir).where(F.col("x").isNotNull()).dropDuplicates(["point_id"])
    )
    paired = regression.predict_all(points.select("point_id", "x"), _models(spark, data_dir))
    return paired.select("point_id", "model_id", "prediction")


def candidate_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid candidate's predictions at the ends of the x range of the examples."""
    return regression.predict_endpoints(_moments(spark, data_dir), _models(spark, data_dir))


def model_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halved mean squared error J of each valid candidate."""
    return regression.cost(_moments(spark, data_dir), _models(spark, data_dir))


def cost_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient of J at each valid candidate's parameters."""
    return regression.gradient(_moments(spark, data_dir), _models(spark, data_dir))


def cost_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """J over an 81 x 81 grid of intercepts and slopes, on x and y as given."""
    return regression.cost_surface(
        _moments(spark, data_dir), spark, GRID_LOW, GRID_STEP, GRID_SIZE
    )


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least squares line; fails when x is constant over the examples."""
    t0, t1 = regression.fit_line(_points(spark, data_dir))
    return spark.createDataFrame([(t0, t1)], "theta0 double, theta1 double")


def least_squares_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and residual of every distinct point with an x under the fitted line."""
    points = _points(spark, data_dir)
    t0, t1 = regression.fit_line(points)
    prediction = F.lit(t0) + F.lit(t1) * F.col("x")
    return (
        points.where(F.col("x").isNotNull())
        .dropDuplicates(["point_id"])
        .select(
            "point_id",
            prediction.alias("prediction"),
            (F.col("y") - prediction).alias("residual"),
        )
    )


def polynomial_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares quadratic in x; fails with fewer than three distinct x values."""
    theta = regression.fit_polynomial(_points(spark, data_dir), "x", "y", degree=2)
    return spark.createDataFrame([tuple(theta)], "theta0 double, theta1 double, theta2 double")


def polynomial_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and residual of every distinct point with an x under the fitted quadratic."""
    points = _points(spark, data_dir)
    x = F.col("x")
    prediction = regression.fit_centred_polynomial(points, "x", "y", degree=2).predict(x)
    return (
        points.where(x.isNotNull())
        .dropDuplicates(["point_id"])
        .select(
            "point_id",
            prediction.alias("prediction"),
            (F.col("y") - prediction).alias("residual"),
        )
    )


def multifeature_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and residual of every distinct example under the fit of y to all features.

    The fitted coefficients are written as a one-row table.
    """
    rows = read_table(spark, data_dir, "training_examples")
    theta = regression.fit_least_squares(rows, FEATURES, "y")
    fitted = spark.createDataFrame([tuple(theta)], ", ".join(f"theta{i} double" for i in range(len(theta))))
    fitted.write.parquet(f"{run_folder(spark, 'multifeature_predictions')}/coefficients")
    prediction = sum((F.lit(t) * F.col(c) for t, c in zip(theta[1:], FEATURES)), F.lit(theta[0]))
    distinct = rows.dropna(subset=FEATURES).dropDuplicates(["example_id"])
    return distinct.select("example_id", prediction.alias("prediction"), (F.col("y") - prediction).alias("residual"))


def multifeature_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters and cost of full-batch descent in all features, kept as a table."""
    moments = regression.feature_moments(read_table(spark, data_dir, "training_examples"), FEATURES, "y")
    rows = descent.multifeature_descent(moments, DESCENT_ALPHA, DESCENT_ITERATIONS)
    history = spark.createDataFrame(rows, "iteration int, theta array<double>, cost double")
    return materialize(history, f"{run_folder(spark, 'multifeature_descent')}/history")


def multifeature_minibatch_descent(spark: SparkSession, data_dir: str, batch_size: int = 256) -> DataFrame:
    """Mini-batch descent in several features: parameters and cost over all examples after each pass."""
    table = read_table(spark, data_dir, "training_examples")
    history = descent.multifeature_minibatch_descent(table, FEATURES, "y", DESCENT_ALPHA, batch_size, DESCENT_ITERATIONS, DESCENT_SEED)
    return spark.createDataFrame(history, "pass_no int, updates bigint, theta array<double>, cost double")


def multifeature_holdout_costs(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Cost of batch descent over its training examples and over the fifth held out from it, by iteration.

    Copies of an example are on the same side, as every fifth ``example_id`` is held out.  The
    means and deviations that scale new examples, and the final parameters, are written as
    ``scaling`` and ``parameters`` in the folder ``tables``, by default a new one under the
    shared checkpoint folder.
    """
    table = read_table(spark, data_dir, "training_examples")
    training = regression.feature_moments(table.where("example_id % 5 <> 0"), FEATURES, "y")
    history = descent.multifeature_descent(training, DESCENT_ALPHA, DESCENT_ITERATIONS)
    held_out = table.where("example_id % 5 = 0").dropna(subset=[*FEATURES, "y"])
    judge = lambda theta: None
    if not held_out.isEmpty():
        judge = descent.transferred_cost(training, regression.feature_moments(held_out, FEATURES, "y"))

    tables = tables or run_folder(spark, "multifeature_holdout_costs")
    scaling = zip([*FEATURES, "y"], training.means.tolist(), training.cov.diagonal() ** 0.5)
    spark.createDataFrame([(c, mean, float(sd)) for c, mean, sd in scaling], "name string, mean double, deviation double").write.parquet(f"{tables}/scaling")
    spark.createDataFrame([(history[-1][1],)], "theta array<double>").write.parquet(f"{tables}/parameters")
    rows = [(it, cost, judge(np.array(theta))) for it, theta, cost in history]
    return spark.createDataFrame(rows, "iteration int, train_cost double, test_cost double")


def polynomial_degree_selection(spark: SparkSession, data_dir: str, folds: int = 5, most: int = 5) -> DataFrame:
    """Costs of polynomials of degree 1 to ``most``, and which one predicts left-out examples best.

    Copies of a point share a fold, as folds go by ``point_id``.
    """
    fold = F.pmod("point_id", F.lit(folds)).cast("int")
    costs = regression.polynomial_costs(_points(spark, data_dir), "x", "y", fold, folds, range(1, most + 1))
    best = min(costs, key=lambda c: (c[2], c[0]))[0]
    return spark.createDataFrame([(*c, c[0] == best) for c in costs], "degree int, fit_cost double, cv_cost double, best boolean")


def fitted_line_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted line's predictions at the smallest and largest x."""
    mo = _moments(spark, data_dir)
    if mo.m == 0 or mo.sxx <= 0:
        raise regression.RankDeficientError("x is constant over the examples")
    t1 = mo.sxy / mo.sxx
    t0 = mo.mean_y - t1 * mo.mean_x
    row = (mo.x_min, t0 + t1 * mo.x_min, mo.x_max, t0 + t1 * mo.x_max)
    return spark.createDataFrame(
        [row], "x_min double, y_at_min double, x_max double, y_at_max double"
    )


def standardize_points(spark: SparkSession, data_dir: str, statistics: str | None = None) -> DataFrame:
    """Examples scaled to zero mean and unit population sd.

    ``statistics`` names the folder for a one-row table of the means and deviations, which
    mapping back to original units needs; without it, they go to a new folder under the shared
    checkpoint folder.  ``regression.standardize`` returns both at once.
    """
    scaled, scaling = regression.standardize(_points(spark, data_dir))
    spark.createDataFrame(
        [(scaling.mean_x, scaling.sd_x, scaling.mean_y, scaling.sd_y)],
        "mean_x double, sd_x double, mean_y double, sd_y double",
    ).write.parquet(statistics or f"{run_folder(spark, 'standardize_points')}/statistics")
    return scaled.select("point_id", "x_std", "y_std")


def destandardize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized examples mapped back to original units with the stored statistics."""
    scaled, scaling = regression.standardize(_points(spark, data_dir))
    out = run_folder(spark, "destandardize_points")
    stored = materialize(scaled.select("point_id", "x_std", "y_std"), f"{out}/standardized")
    return regression.destandardize(stored, scaling).select("point_id", "x", "y")


def _standard(spark: SparkSession, data_dir: str) -> descent.StandardMoments:
    return descent.standard_moments(_moments(spark, data_dir))


def _history(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, descent.HISTORY_SCHEMA)


def batch_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-batch descent from (0, 0), alpha 0.1, 1,000 iterations, on standardized data."""
    sm = _standard(spark, data_dir)
    return _history(spark, descent.batch_descent(sm, DESCENT_START, DESCENT_ALPHA, DESCENT_ITERATIONS))


def batch_descent_short_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five full-batch steps from (3, 3) at alpha 0.1."""
    sm = _standard(spark, data_dir)
    return _history(spark, descent.batch_descent(sm, SHORT_START, DESCENT_ALPHA, SHORT_ITERATIONS))


def descent_fit_original_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch descent on standardized data, with the final line stated in original units."""
    mo = _moments(spark, data_dir)
    sm = descent.standard_moments(mo)
    _, t0, t1, _ = descent.batch_descent(sm, DESCENT_START, DESCENT_ALPHA, DESCENT_ITERATIONS)[-1]
    slope = t1 * mo.sd_y / mo.sd_x if mo.sd_x > 0 else 0.0
    intercept = mo.mean_y + mo.sd_y * t0 - slope * mo.mean_x
    return spark.createDataFrame([(intercept, slope)], "intercept double, slope double")


def learning_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final cost and divergence of batch descent for each learning rate and iteration count."""
    rows = descent.learning_rate_sweep(_standard(spark, data_dir), SWEEP_ALPHAS, SWEEP_ITERATIONS)
    return spark.createDataFrame(
        rows,
        "alpha double, max_iter int, theta0 double, theta1 double, cost double, diverged boolean",
    )


def _scaled(spark: SparkSession, data_dir: str):
    mo = _moments(spark, data_dir)
    scaled, _ = regression.standardize(_points(spark, data_dir), scaling=regression.scaling_of(mo))
    return scaled, descent.standard_moments(mo)


def stochastic_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-example updates from (0, 0), alpha 0.1, 1,000 iterations: one pass over all
    examples in hashed shards of about 1,000, averaged."""
    scaled, sm = _scaled(spark, data_dir)
    rows = descent.stochastic_descent(
        scaled, sm, DESCENT_START, DESCENT_ALPHA, DESCENT_ITERATIONS, seed=DESCENT_SEED
    )
    return _history(spark, rows)


def minibatch_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates by batches of about 256 examples from (0, 0), alpha 0.1, 1,000 iterations."""
    scaled, sm = _scaled(spark, data_dir)
    rows = descent.minibatch_descent(
        scaled, sm, DESCENT_START, DESCENT_ALPHA, DESCENT_ITERATIONS, seed=DESCENT_SEED
    )
    return _history(spark, rows)


def compare_descent_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch, stochastic and mini-batch cost curves from (-3, 2) over 1,000 iterations."""
    scaled, sm = _scaled(spark, data_dir)
    curves = {
        "batch": descent.batch_descent(sm, COMPARE_START, DESCENT_ALPHA, DESCENT_ITERATIONS),
        "stochastic": descent.stochastic_descent(
            scaled, sm, COMPARE_START, DESCENT_ALPHA, DESCENT_ITERATIONS, seed=DESCENT_SEED
        ),
        "minibatch": descent.minibatch_descent(
            scaled, sm, COMPARE_START, DESCENT_ALPHA, DESCENT_ITERATIONS, seed=DESCENT_SEED
        ),
    }
    rows = [(name, *r) for name, hist in curves.items() for r in hist]
    return spark.createDataFrame(
        rows, "variant string, iteration int, theta0 double, theta1 double, cost double"
    )


# DuckDB statements stating what the jobs above return, over views named like the tables.
_EXAMPLES = "SELECT x, y FROM training_points WHERE x IS NOT NULL AND y IS NOT NULL"
_VALID = (
    "SELECT model_id, theta0, theta1 FROM candidate_models "
    "WHERE theta0 IS NOT NULL AND theta1 IS NOT NULL AND theta2 IS NULL"
)
CANDIDATE_MODEL_ERRORS_SQL = f"""
    SELECT model_id, sum((y - (theta0 + theta1 * x)) ** 2) AS sse
    FROM ({_VALID}) m, ({_EXAMPLES}) e GROUP BY model_id"""
BEST_CANDIDATE_MODEL_SQL = f"""
    SELECT model_id, theta0, theta1, sum((y - (theta0 + theta1 * x)) ** 2) AS sse
    FROM ({_VALID}) m, ({_EXAMPLES}) e GROUP BY model_id, theta0, theta1
    ORDER BY sse, model_id LIMIT 1"""
CANDIDATE_PREDICTIONS_SQL = f"""
    SELECT point_id, model_id, theta0 + theta1 * x AS prediction
    FROM ({_VALID}) m,
         (SELECT DISTINCT point_id, x FROM training_points WHERE x IS NOT NULL) p"""
CANDIDATE_ENDPOINTS_SQL = f"""
    SELECT model_id, lo AS x_min, theta0 + theta1 * lo AS y_at_min,
           hi AS x_max, theta0 + theta1 * hi AS y_at_max
    FROM ({_VALID}) m, (SELECT min(x) AS lo, max(x) AS hi FROM ({_EXAMPLES})) r"""
MODEL_COST_SQL = f"""
    SELECT model_id, sum((theta0 + theta1 * x - y) ** 2) / (2 * count(*)) AS cost
    FROM ({_VALID}) m, ({_EXAMPLES}) e GROUP BY model_id"""
COST_GRADIENT_SQL = f"""
    SELECT model_id, avg(theta0 + theta1 * x - y) AS grad0,
           avg((theta0 + theta1 * x - y) * x) AS grad1
    FROM ({_VALID}) m, ({_EXAMPLES}) e GROUP BY model_id"""
COST_SURFACE_SQL = f"""
    WITH g AS (SELECT round(-4 + 0.1 * a, 10) AS theta0, round(-4 + 0.1 * b, 10) AS theta1
               FROM range(81) t(a), range(81) u(b))
    SELECT theta0, theta1, sum((theta0 + theta1 * x - y) ** 2) / (2 * count(*)) AS cost
    FROM g, ({_EXAMPLES}) e GROUP BY theta0, theta1"""
LEAST_SQUARES_FIT_SQL = f"""
    SELECT regr_intercept(y, x) AS theta0, regr_slope(y, x) AS theta1 FROM ({_EXAMPLES})"""
LEAST_SQUARES_PREDICTIONS_SQL = f"""
    WITH f AS (SELECT regr_intercept(y, x) AS a, regr_slope(y, x) AS b FROM ({_EXAMPLES})),
    p AS (SELECT DISTINCT point_id, x, y FROM training_points WHERE x IS NOT NULL)
    SELECT point_id, a + b * x AS prediction, y - (a + b * x) AS residual FROM p, f"""
FITTED_LINE_ENDPOINTS_SQL = f"""
    WITH f AS (SELECT regr_intercept(y, x) AS a, regr_slope(y, x) AS b,
                      min(x) AS lo, max(x) AS hi FROM ({_EXAMPLES}))
    SELECT lo AS x_min, a + b * lo AS y_at_min, hi AS x_max, a + b * hi AS y_at_max FROM f"""
STANDARDIZE_POINTS_SQL = """
    WITH e AS (SELECT point_id, x, y FROM training_points WHERE x IS NOT NULL AND y IS NOT NULL),
    s AS (SELECT avg(x) AS mx, stddev_pop(x) AS sx, avg(y) AS my, stddev_pop(y) AS sy FROM e)
    SELECT point_id,
           CASE WHEN sx = 0 THEN 0 ELSE (x - mx) / sx END AS x_std,
           CASE WHEN sy = 0 THEN 0 ELSE (y - my) / sy END AS y_std
    FROM e, s"""
DESTANDARDIZE_POINTS_SQL = """
    SELECT point_id, x, y FROM training_points WHERE x IS NOT NULL AND y IS NOT NULL"""
# Batch descent as a recursive query over the standardized sums.
_STANDARD_SUMS = """
    e AS (SELECT x, y FROM training_points WHERE x IS NOT NULL AND y IS NOT NULL),
    s AS (SELECT avg(x) AS mx, stddev_pop(x) AS sx, avg(y) AS my, stddev_pop(y) AS sy FROM e),
    z AS (SELECT CASE WHEN sx = 0 THEN 0 ELSE (x - mx) / sx END AS xs,
                 CASE WHEN sy = 0 THEN 0 ELSE (y - my) / sy END AS ys FROM e, s),
    k AS (SELECT count(*)::DOUBLE AS m, sum(xs) AS a, sum(ys) AS b, sum(xs * xs) AS aa,
                 sum(ys * ys) AS bb, sum(xs * ys) AS ab FROM z)"""


def _descent_sql(t0: float, t1: float, alpha: float, n: int) -> str:
    cost = "(m * t0 * t0 + t1 * t1 * aa + bb + 2 * t0 * t1 * a - 2 * t0 * b - 2 * t1 * ab) / (2 * m)"
    return f"""
    WITH RECURSIVE {_STANDARD_SUMS},
    h(iteration, t0, t1) AS (
        SELECT 0, {t0}::DOUBLE, {t1}::DOUBLE
        UNION ALL
        SELECT iteration + 1,
               t0 - {alpha} * (m * t0 + t1 * a - b) / m,
               t1 - {alpha} * (t0 * a + t1 * aa - ab) / m
        FROM h, k WHERE iteration < {n})
    SELECT iteration::INTEGER AS iteration, t0 AS theta0, t1 AS theta1, {cost} AS cost
    FROM h, k"""


BATCH_GRADIENT_DESCENT_SQL = _descent_sql(*DESCENT_START, DESCENT_ALPHA, DESCENT_ITERATIONS)
BATCH_DESCENT_SHORT_RUN_SQL = _descent_sql(*SHORT_START, DESCENT_ALPHA, SHORT_ITERATIONS)
