"""Linear models over tables of examples.

The building block is one distributed aggregation of numerically stable moments: counts,
means, population variances and covariances (Spark merges them pairwise, so partial results
from any number of tasks combine without cancellation).  Only these O(d^2) numbers reach
the driver; fitting, scoring candidate models and cost grids are arithmetic on them, so a
model table or grid of any size is a projection, never a join against the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RankDeficientError(ValueError):
    """The least squares problem has no unique solution."""


@dataclass(frozen=True)
class LineMoments:
    """Moments of two columns over the examples (rows where both are non-null)."""

    m: int
    mean_x: float
    mean_y: float
    sxx: float  # sum of (x - mean_x)^2
    syy: float  # sum of (y - mean_y)^2
    sxy: float  # sum of (x - mean_x)(y - mean_y)
    x_min: float | None
    x_max: float | None

    @property
    def sd_x(self) -> float:
        return float(np.sqrt(self.sxx / self.m)) if self.m else 0.0

    @property
    def sd_y(self) -> float:
        return float(np.sqrt(self.syy / self.m)) if self.m else 0.0


def examples(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Rows usable for fitting: both ``x`` and ``y`` non-null.  Repeated rows each count."""
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull())


def line_moments(df: DataFrame, x: str = "x", y: str = "y") -> LineMoments:
    """Count, means, centred sums of squares and products, and the x range, in one pass."""
    row = (
        examples(df, x, y)
        .agg(
            F.count(F.lit(1)).alias("m"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
            F.var_pop(x).alias("var_x"),
            F.var_pop(y).alias("var_y"),
            F.covar_pop(x, y).alias("cov_xy"),
            F.min(x).alias("x_min"),
            F.max(x).alias("x_max"),
        )
        .first()
    )
    m = int(row["m"])
    if m == 0:
        return LineMoments(0, 0.0, 0.0, 0.0, 0.0, 0.0, None, None)
    return LineMoments(
        m=m,
        mean_x=float(row["mean_x"]),
        mean_y=float(row["mean_y"]),
        sxx=float(row["var_x"]) * m,
        syy=float(row["var_y"]) * m,
        sxy=float(row["cov_xy"]) * m,
        x_min=float(row["x_min"]),
        x_max=float(row["x_max"]),
    )


def design_matrix(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Prepend the constant 1 to each row's features, as an array column."""
    return df.withColumn(out, F.array(F.lit(1.0), *[F.col(c).cast("double") for c in cols]))


def polynomial_features(df: DataFrame, x: str, degree: int) -> tuple[DataFrame, list[str]]:
    """Add ``x^2 .. x^degree`` columns; the model stays linear in its parameters."""
    names = [x] + [f"{x}_pow{k}" for k in range(2, degree + 1)]
    for k in range(2, degree + 1):
        df = df.withColumn(f"{x}_pow{k}", F.pow(F.col(x).cast("double"), float(k)))
    return df, names


def _solve_centred(cov: np.ndarray, cov_y: np.ndarray, tol: float = 1e-10) -> np.ndarray:
    """Solve cov @ beta = cov_y, refusing singular or numerically singular systems."""
    var = np.diag(cov)
    if np.any(~np.isfinite(var)) or np.any(var <= 0):
        raise RankDeficientError("a feature is constant over the examples; the fit is not unique")
    scale = 1.0 / np.sqrt(var)
    corr = cov * np.outer(scale, scale)
    if np.linalg.eigvalsh(corr).min() < tol:
        raise RankDeficientError("features are collinear over the examples; the fit is not unique")
    return np.linalg.solve(corr, cov_y * scale) * scale


@dataclass(frozen=True)
class FeatureMoments:
    """Count, means and population covariances of several features and, last, the label."""

    m: int
    means: np.ndarray
    cov: np.ndarray


def feature_moments(df: DataFrame, features: list[str], label: str) -> FeatureMoments:
    """Moments over the rows where all features and the label are non-null, in one pass."""
    names = features + [label]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    row = (
        df.dropna(subset=names)
        .agg(
            F.count(F.lit(1)).alias("m"),
            *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs],
        )
        .first()
    )
    if not row["m"]:
        raise RankDeficientError("no complete examples")
    cov = np.empty((len(names), len(names)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"]
    return FeatureMoments(row["m"], np.array([row[f"mean_{i}"] for i in range(len(names))]), cov)


def fit_least_squares(df: DataFrame, features: list[str], label: str) -> list[float]:
    """theta minimizing sum((label - theta0 - sum_j theta_j * f_j)^2) over complete rows.

    The driver solves the centred normal equations (a d x d system), which is the same
    solution as (X^T X)^-1 X^T y but without forming or inverting X^T X.
    Raises ``RankDeficientError`` when the solution is not unique.
    """
    mo = feature_moments(df, features, label)
    beta = _solve_centred(mo.cov[:-1, :-1], mo.cov[:-1, -1])
    return [float(mo.means[-1] - mo.means[:-1] @ beta), *map(float, beta)]


def fit_line(df: DataFrame, x: str = "x", y: str = "y") -> tuple[float, float]:
    """The least squares line through the examples; fails when x is constant."""
    mo = line_moments(df, x, y)
    if mo.m == 0 or mo.sxx <= 0:
        raise RankDeficientError("x is constant over the examples; the line is not unique")
    slope = mo.sxy / mo.sxx
    return mo.mean_y - slope * mo.mean_x, slope


@dataclass(frozen=True)
class PolynomialFit:
    """A polynomial in z = (x - mean) / sd, which stays accurate for x far from zero."""

    mean: float
    sd: float
    theta: list[float]

    def predict(self, x: Column) -> Column:
        z = (x - F.lit(self.mean)) / F.lit(self.sd)
        value = F.lit(self.theta[-1])
        for t in reversed(self.theta[:-1]):
            value = value * z + F.lit(t)
        return value

    def coefficients(self) -> list[float]:
        """``theta0, theta1, ...`` of the same polynomial in x."""
        z = np.poly1d([1.0 / self.sd, -self.mean / self.sd])
        in_x = np.poly1d(self.theta[::-1])(z).coeffs[::-1]
        return [*map(float, in_x), *[0.0] * (len(self.theta) - len(in_x))]


def fit_polynomial(df: DataFrame, x: str, y: str, degree: int = 2) -> list[float]:
    """Least squares polynomial ``theta0 + theta1 x + ... + theta_degree x^degree``."""
    return fit_centred_polynomial(df, x, y, degree).coefficients()


def fit_centred_polynomial(df: DataFrame, x: str, y: str, degree: int = 2) -> PolynomialFit:
    """The least squares polynomial; fails with no more than ``degree`` distinct x values."""
    mo = line_moments(df, x, y)
    if mo.sxx <= 0:
        raise RankDeficientError("x is constant over the examples; the fit is not unique")
    scaled = examples(df, x, y).select(((F.col(x) - mo.mean_x) / mo.sd_x).alias("z"), F.col(y).alias("y"))
    with_powers, names = polynomial_features(scaled, "z", degree)
    return PolynomialFit(mo.mean_x, mo.sd_x, fit_least_squares(with_powers, names, "y"))


def polynomial_costs(df: DataFrame, x: str, y: str, fold: Column, folds: int, degrees: range) -> list[tuple[int, float, float]]:
    """``(degree, fit_cost, cv_cost)`` of the least squares polynomial of each degree.

    ``fit_cost`` is the halved mean squared error of the fit to all examples, ``cv_cost`` the
    same where each example is predicted by the fit to the other folds; ``fold`` numbers them
    from 0.  One aggregation gives the moments of each fold; leaving a fold out is a subtraction.
    Fails if any fit is not unique.

    Polynomials are written in Legendre polynomials of x moved and scaled to -1..1, whose
    products keep their digits wherever x lies.
    """
    mo = line_moments(df, x, y)
    if mo.sxx <= 0:
        raise RankDeficientError("x is constant over the examples; the fit is not unique")
    middle, half = (mo.x_min + mo.x_max) / 2, (mo.x_max - mo.x_min) / 2
    u = (F.col(x) - middle) / half
    terms = [F.lit(1.0), u]
    for k in range(1, degrees[-1]):
        terms.append(((2 * k + 1) * u * terms[k] - k * terms[k - 1]) / (k + 1))
    size = len(terms) + 1
    named = examples(df, x, y).select(fold.alias("fold"), *(t.alias(f"p{k}") for k, t in enumerate(terms)), (F.col(y) - mo.mean_y).alias(f"p{size - 1}"))
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = np.zeros((folds, size, size))
    for row in named.groupBy("fold").agg(*(F.sum(F.col(f"p{i}") * F.col(f"p{j}")) for i, j in pairs)).collect():
        for (i, j), value in zip(pairs, row[1:]):
            sums[row[0], i, j] = sums[row[0], j, i] = value
    whole = sums.sum(axis=0)

    def fit(products: np.ndarray, degree: int) -> np.ndarray:
        """Coefficients of the fit, followed by -1 for the label."""
        used = products[: degree + 1, : degree + 1]
        scale = 1 / np.sqrt(np.maximum(np.diag(used), 1e-300))
        even = used * np.outer(scale, scale)
        if np.linalg.eigvalsh(even).min() < 1e-12:
            raise RankDeficientError(f"too few distinct values of x for degree {degree}; the fit is not unique")
        theta = np.zeros(size)
        theta[: degree + 1] = np.linalg.solve(even, products[: degree + 1, -1] * scale) * scale
        theta[-1] = -1
        return theta

    error = lambda theta, products: float(theta @ products @ theta)
    return [
        (degree, error(fit(whole, degree), whole) / (2 * mo.m), sum(error(fit(whole - part, degree), part) for part in sums) / (2 * mo.m))
        for degree in degrees
    ]


# ---------------------------------------------------------------------------------------
# Hand-written candidate models: (model_id, theta0, theta1, theta2)


def valid_models(models: DataFrame) -> DataFrame:
    """Proper lines: intercept and slope present, no third coefficient."""
    return models.where(
        F.col("theta0").isNotNull() & F.col("theta1").isNotNull() & F.col("theta2").isNull()
    ).select("model_id", "theta0", "theta1")


def _sse(mo: LineMoments, t0: Column, t1: Column) -> Column:
    """sum((y - t0 - t1 x)^2) from centred moments:
    Syy - 2 t1 Sxy + t1^2 Sxx + m (mean_y - t0 - t1 mean_x)^2."""
    offset = F.lit(mo.mean_y) - t0 - t1 * F.lit(mo.mean_x)
    return (
        F.lit(mo.syy)
        - t1 * F.lit(2.0 * mo.sxy)
        + t1 * t1 * F.lit(mo.sxx)
        + offset * offset * F.lit(float(mo.m))
    )


def squared_error(mo: LineMoments, models: DataFrame) -> DataFrame:
    """``(model_id, sse)``: plain sum of squared errors of each valid model."""
    v = valid_models(models)
    return v.select("model_id", _sse(mo, F.col("theta0"), F.col("theta1")).alias("sse"))


def cost(mo: LineMoments, models: DataFrame) -> DataFrame:
    """``(model_id, cost)``: J = sse / (2m)."""
    v = valid_models(models)
    j = _sse(mo, F.col("theta0"), F.col("theta1")) / F.lit(2.0 * mo.m)
    return v.select("model_id", j.alias("cost"))


def gradient(mo: LineMoments, models: DataFrame) -> DataFrame:
    """``(model_id, grad0, grad1)``: sum(r) / m and sum(r x) / m with r = prediction - y."""
    v = valid_models(models)
    t0, t1 = F.col("theta0"), F.col("theta1")
    sum_r = (t0 + t1 * F.lit(mo.mean_x) - F.lit(mo.mean_y)) * F.lit(float(mo.m))
    sum_rx = t1 * F.lit(mo.sxx) - F.lit(mo.sxy) + F.lit(mo.mean_x) * sum_r
    return v.select(
        "model_id",
        (sum_r / F.lit(float(mo.m))).alias("grad0"),
        (sum_rx / F.lit(float(mo.m))).alias("grad1"),
    )


def best_model(mo: LineMoments, models: DataFrame) -> DataFrame:
    """The valid model with the least error; the smaller ``model_id`` wins ties."""
    v = valid_models(models)
    scored = v.withColumn("sse", _sse(mo, F.col("theta0"), F.col("theta1")))
    return scored.orderBy("sse", "model_id").limit(1)


def predict_endpoints(mo: LineMoments, models: DataFrame) -> DataFrame:
    """Each valid model's predictions at the smallest and largest x of the examples."""
    v = valid_models(models)
    lo, hi = F.lit(mo.x_min).cast("double"), F.lit(mo.x_max).cast("double")
    return v.select(
        "model_id",
        lo.alias("x_min"),
        (F.col("theta0") + F.col("theta1") * lo).alias("y_at_min"),
        hi.alias("x_max"),
        (F.col("theta0") + F.col("theta1") * hi).alias("y_at_max"),
    )


def predict_all(points: DataFrame, models: DataFrame, x: str = "x") -> DataFrame:
    """``(point rows..., model_id, prediction)`` for every point and every valid model.

    The output is the full product, so its size is points x models.
    """
    paired = points.crossJoin(valid_models(models))
    return paired.withColumn(
        "prediction", F.col("theta0") + F.col("theta1") * F.col(x)
    ).drop("theta0", "theta1")


def cost_surface(
    mo: LineMoments, spark, lo: float = -4.0, step: float = 0.1, n: int = 81
) -> DataFrame:
    """J over the grid theta0, theta1 in {lo + step * k : k = 0..n-1}, from the moments."""
    k0 = spark.range(n).select(F.col("id").alias("k0"))
    grid = k0.withColumn("k1", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))

    def value(k):
        return F.lit(lo) + k.cast("double") * F.lit(step)

    t0 = F.round(value(F.col("k0")), 10)
    t1 = F.round(value(F.col("k1")), 10)
    return grid.select(
        t0.alias("theta0"),
        t1.alias("theta1"),
        (_sse(mo, t0, t1) / F.lit(2.0 * mo.m)).alias("cost"),
    )


# ---------------------------------------------------------------------------------------
# Standardization


@dataclass(frozen=True)
class Scaling:
    """Means and population standard deviations of x and y over the examples."""

    mean_x: float
    sd_x: float
    mean_y: float
    sd_y: float


def scaling_of(mo: LineMoments) -> Scaling:
    return Scaling(mo.mean_x, mo.sd_x, mo.mean_y, mo.sd_y)


def standardize(
    df: DataFrame, x: str = "x", y: str = "y", scaling: Scaling | None = None
) -> tuple[DataFrame, Scaling]:
    """(v - mean) / population sd for x and y over the examples; a constant column gives 0.

    Returns the scaled example rows (``x_std``, ``y_std`` plus the other columns) and the
    statistics needed to map back.
    """
    if scaling is None:
        scaling = scaling_of(line_moments(df, x, y))

    def scaled(c: str, mean: float, sd: float) -> Column:
        if sd == 0:
            return F.lit(0.0)
        return (F.col(c) - F.lit(mean)) / F.lit(sd)

    rows = examples(df, x, y)
    out = rows.withColumn("x_std", scaled(x, scaling.mean_x, scaling.sd_x)).withColumn(
        "y_std", scaled(y, scaling.mean_y, scaling.sd_y)
    )
    return out, scaling


def destandardize(df: DataFrame, scaling: Scaling, xs: str = "x_std", ys: str = "y_std") -> DataFrame:
    """Inverse of ``standardize``: z * sd + mean, into columns ``x`` and ``y``."""
    return df.withColumn("x", F.col(xs) * F.lit(scaling.sd_x) + F.lit(scaling.mean_x)).withColumn(
        "y", F.col(ys) * F.lit(scaling.sd_y) + F.lit(scaling.mean_y)
    )
