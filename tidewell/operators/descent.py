"""Gradient descent of a line y = theta0 + theta1 x on standardized examples.

Cost J(theta) = sum((theta0 + theta1 xs - ys)^2) / (2m); gradient
g = (sum(r), sum(r xs)) / m with r = theta0 + theta1 xs - ys.

Full-batch descent needs the data only through five sums, so the data is scanned once
and every iteration is arithmetic on the driver.  Stochastic and mini-batch descent see
examples one by one or batch by batch; the data is hashed into shards or batches on the
executors and only per-iteration parameters or per-batch sums come back.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.regression import FeatureMoments, LineMoments, feature_moments

HISTORY_SCHEMA = "iteration int, theta0 double, theta1 double, cost double"


@dataclass(frozen=True)
class StandardMoments:
    """Sums over standardized examples: count, sum xs, sum ys, sum xs^2, sum ys^2, sum xs ys."""

    m: float
    sx: float
    sy: float
    sxx: float
    syy: float
    sxy: float

    def cost(self, t0: float, t1: float) -> float:
        if self.m == 0:
            return float("nan")
        total = (
            self.m * t0 * t0
            + t1 * t1 * self.sxx
            + self.syy
            + 2.0 * t0 * t1 * self.sx
            - 2.0 * t0 * self.sy
            - 2.0 * t1 * self.sxy
        )
        return total / (2.0 * self.m)

    def gradient(self, t0: float, t1: float) -> tuple[float, float]:
        g0 = (self.m * t0 + t1 * self.sx - self.sy) / self.m
        g1 = (t0 * self.sx + t1 * self.sxx - self.sxy) / self.m
        return g0, g1


def standard_moments(mo: LineMoments) -> StandardMoments:
    """Sums of the standardized examples, derived exactly from the centred moments.

    Standardized columns have zero sums; a column with zero spread is all zeros.
    """
    m = float(mo.m)
    sd_x, sd_y = mo.sd_x, mo.sd_y
    sxx = m if sd_x > 0 else 0.0
    syy = m if sd_y > 0 else 0.0
    sxy = mo.sxy / (sd_x * sd_y) if sd_x > 0 and sd_y > 0 else 0.0
    return StandardMoments(m, 0.0, 0.0, sxx, syy, sxy)


def batch_descent(
    sm: StandardMoments, theta: tuple[float, float], alpha: float, max_iter: int
) -> list[tuple[int, float, float, float]]:
    """``(iteration, theta0, theta1, cost)`` for iterations 0..max_iter; row 0 is the start."""
    t0, t1 = float(theta[0]), float(theta[1])
    history = [(0, t0, t1, sm.cost(t0, t1))]
    with np.errstate(all="ignore"):
        for it in range(1, max_iter + 1):
            g0, g1 = sm.gradient(t0, t1)
            t0, t1 = t0 - alpha * g0, t1 - alpha * g1
            history.append((it, t0, t1, sm.cost(t0, t1)))
    return history


def multifeature_descent(
    mo: FeatureMoments, alpha: float, max_iter: int
) -> list[tuple[int, list[float], float]]:
    """``(iteration, theta, cost)`` of full-batch descent from zeros on standardized columns.

    ``theta`` has the intercept first.  A constant column counts as all zeros.
    """
    products, with_label, _ = _standard_products(mo)
    cost = standard_cost(mo)
    theta, history = np.zeros(len(with_label)), []
    for it in range(max_iter + 1):
        history.append((it, theta.tolist(), cost(theta)))
        theta = theta - alpha * (products @ theta - with_label)
    return history


def _standard_products(mo: FeatureMoments) -> tuple[np.ndarray, np.ndarray, float]:
    """Mean products of the standardized columns: the constant 1 and the features with each other, with the label, and its square."""
    sd = np.sqrt(np.diag(mo.cov))
    scale = np.divide(1.0, sd, out=np.zeros_like(sd), where=sd > 0)
    corr = mo.cov * np.outer(scale, scale)
    products = np.eye(len(sd))  # standardized columns have zero means
    products[1:, 1:] = corr[:-1, :-1]
    return products, np.append(0.0, corr[:-1, -1]), float(corr[-1, -1])


def standard_cost(mo: FeatureMoments) -> Callable[[np.ndarray], float]:
    """The cost of parameters, the intercept first, over all standardized examples."""
    products, with_label, square = _standard_products(mo)
    return lambda theta: float(theta @ products @ theta - 2 * theta @ with_label + square) / 2


def transferred_cost(scaling: FeatureMoments, mo: FeatureMoments) -> Callable[[np.ndarray], float]:
    """The cost of parameters over the examples of ``mo``, scaled as those of ``scaling`` are.

    This is how parameters found on training examples are judged on others.
    """
    sd = np.sqrt(np.diag(scaling.cov))
    scale = np.divide(1.0, sd, out=np.zeros_like(sd), where=sd > 0)
    means, cov = (mo.means - scaling.means) * scale, mo.cov * np.outer(scale, scale)

    def cost(theta: np.ndarray) -> float:
        # The error of an example is theta0 plus its scaled values times these weights.
        weights = np.append(theta[1:], -1.0)
        return float((theta[0] + weights @ means) ** 2 + weights @ cov @ weights) / 2

    return cost


def learning_rate_sweep(
    sm: StandardMoments,
    alphas: list[float],
    iteration_counts: list[int],
    theta: tuple[float, float] = (0.0, 0.0),
) -> list[tuple[float, int, float, float, float, bool]]:
    """Final parameters and cost per (alpha, iterations); diverged when the final cost is
    not finite or exceeds the cost at the start."""
    start = sm.cost(*theta)
    out = []
    for alpha in alphas:
        for n in iteration_counts:
            _, t0, t1, c = batch_descent(sm, theta, alpha, n)[-1]
            diverged = (not math.isfinite(c)) or c > start
            out.append((float(alpha), int(n), t0, t1, c, bool(diverged)))
    return out


# Copies of one example are expanded in chunks of this many rows, so an example repeated
# a billion times is spread over many tasks instead of being expanded by one.
COPY_CHUNK = 4096


def spread_copies(scaled: DataFrame, seed: int, shards: int, id_col: str, columns: list[str]) -> DataFrame:
    """One row per example copy with a shard and a walk order derived from its key.

    Copies are counted by a partial aggregation, expanded chunk by chunk after a shuffle of
    the (few) chunk rows, and each copy is hashed to a shard on its own, so a hot example
    cannot overload one shard.  Shard and order depend only on the data and ``seed``, not
    on how the input is partitioned.
    """
    distinct = scaled.groupBy(id_col, *columns).agg(F.count(F.lit(1)).alias("_copies"))
    last_chunk = F.floor((F.col("_copies") - 1) / F.lit(COPY_CHUNK))
    chunks = distinct.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    spread = chunks.repartition(id_col, "_chunk")
    first = F.col("_chunk") * F.lit(COPY_CHUNK)
    last = F.least(first + F.lit(COPY_CHUNK), F.col("_copies")) - 1
    copies = spread.withColumn("_k", F.explode(F.sequence(first, last)))
    return copies.select(
        *columns,
        F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col("_k")), F.lit(shards)).alias("_shard"),
        F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col("_k")).alias("_order"),
        F.col(id_col).alias("_id"),
        F.col("_k"),
    )


# Shards that one task walks at the same time.
SHARDS_TOGETHER = 256


def walk_shards(design: np.ndarray, label: np.ndarray, sizes: np.ndarray, theta: np.ndarray, alpha: float, marks: int) -> np.ndarray:
    """Parameters of each shard after each of ``marks`` equal parts of its walk, the start first.

    The rows of ``design`` (with a leading 1) and ``label`` are the shards' examples one after
    another, ``sizes`` of them each.  Every step updates all shards that still have an example.
    """
    first = np.cumsum(sizes) - sizes
    at = np.rint(np.arange(marks + 1)[:, None] * sizes / marks).astype(np.int64)
    now = np.tile(theta.astype(float), (len(sizes), 1))
    found = np.empty((marks + 1, *now.shape))
    with np.errstate(all="ignore"):
        for step in range(int(sizes.max(initial=0)) + 1):
            mark, shard = np.nonzero(at == step)
            found[mark, shard] = now[shard]
            walking = np.flatnonzero(step < sizes)
            z, y = design[first[walking] + step], label[first[walking] + step]
            error = np.einsum("ij,ij->i", now[walking], z) - y
            now[walking] -= alpha * error[:, None] * z
    return found


def stochastic_descent(
    scaled: DataFrame,
    sm: StandardMoments,
    theta: tuple[float, ...],
    alpha: float,
    max_iter: int,
    seed: int = 0,
    shard_size: int | None = None,
    id_col: str = "point_id",
    features: tuple[str, ...] = ("x_std",),
    label: str = "y_std",
) -> list[tuple]:
    """One example per update, in one pass over every example, by parameter mixing.

    The examples are hashed into about m / ``shard_size`` shards (``shard_size`` defaults
    to ``max_iter``), so a shard holds about ``max_iter`` examples.  Each shard starts at
    ``theta``, the intercept first, and walks its examples in a seeded hash order, updating
    after every example.  Iteration t reports the mean over shards of the parameters after a
    fraction t / max_iter of each shard's walk (about t updates) and its cost over all examples.
    """
    start, names = np.array(theta, dtype=float), [f"theta{i}" for i in range(len(theta))]
    shards = max(1, math.ceil(sm.m / int(shard_size or max_iter)))
    columns = [*features, label]
    keyed = spread_copies(scaled, seed, shards, id_col, columns).withColumn("_block", F.floor(F.col("_shard") / SHARDS_TOGETHER))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_shard", "_order", "_id", "_k"])
        design = np.column_stack([np.ones(len(pdf)), pdf[list(features)].to_numpy(dtype=float)])
        sizes = np.unique(pdf["_shard"].to_numpy(), return_counts=True)[1]
        walked = walk_shards(design, pdf[label].to_numpy(dtype=float), sizes, start, alpha, max_iter)
        sums = pd.DataFrame(walked.sum(axis=1), columns=names)
        sums.insert(0, "iteration", np.arange(max_iter + 1, dtype=np.int32))
        sums.insert(1, "shards", len(sizes))
        return sums

    by_block = keyed.groupBy("_block").applyInPandas(run, f"iteration int, shards long, {', '.join(f'{n} double' for n in names)}")
    mixed = by_block.groupBy("iteration").agg(*((F.sum(n) / F.sum("shards")).alias(n) for n in names))
    rows = [(r[0], *r[1:]) for r in sorted(mixed.collect())] or [(0, *map(float, theta))]
    return [(*row, sm.cost(*row[1:])) for row in rows]


def minibatch_descent(
    scaled: DataFrame,
    sm: StandardMoments,
    theta: tuple[float, float],
    alpha: float,
    max_iter: int,
    batch_size: int = 256,
    seed: int = 0,
    id_col: str = "point_id",
    xs: str = "x_std",
    ys: str = "y_std",
) -> list[tuple[int, float, float, float]]:
    """One update per mini-batch; examples are hashed into batches of about ``batch_size``.

    One aggregation gives each batch's sums; iteration t steps with batch t modulo their number
    (an empty batch leaves the parameters unchanged).  The cost is over all examples.
    """
    nb = max(1, math.ceil(sm.m / batch_size))
    keyed = scaled.withColumn("_batch", F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(nb)))
    sums = keyed.where(F.col("_batch") < max_iter).groupBy("_batch").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(xs).alias("sx"),
        F.sum(ys).alias("sy"),
        F.sum(F.col(xs) * F.col(xs)).alias("sxx"),
        F.sum(F.col(xs) * F.col(ys)).alias("sxy"),
    )
    batches = {int(r["_batch"]): r for r in sums.collect()}
    t0, t1 = float(theta[0]), float(theta[1])
    history = [(0, t0, t1, sm.cost(t0, t1))]
    with np.errstate(all="ignore"):
        for it in range(1, max_iter + 1):
            b = batches.get((it - 1) % nb)
            if b is not None:
                n = float(b["n"])
                g0 = (n * t0 + t1 * b["sx"] - b["sy"]) / n
                g1 = (t0 * b["sx"] + t1 * b["sxx"] - b["sxy"]) / n
                t0, t1 = t0 - alpha * g0, t1 - alpha * g1
            history.append((it, t0, t1, sm.cost(t0, t1)))
    return history


# ---------------------------------------------------------------------------------------
# Mini-batches of an exact size, in any number of features

# Examples that are put in order together when rows are numbered.
NUMBERED_TOGETHER = 100_000


def number_batches(df: DataFrame, columns: list[str], m: int, batches: int, seed: int = 0) -> DataFrame:
    """``batch``, ``columns`` and ``copies``: the ``m`` rows dealt into batches of equal size to within one.

    Rows are numbered in a seeded hash order: within buckets of bounded size, each beginning
    where the ones before end.  Copies of a row are numbered as one range, which may span
    several batches, so that a row with any number of copies is one row here.
    """
    counted = df.groupBy(*columns).agg(F.count("*").alias("copies")).withColumn("order", F.xxhash64(F.lit(seed), *columns))
    buckets = math.ceil(m / NUMBERED_TOGETHER)
    placed = counted.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    totals = placed.groupBy("bucket").agg(F.sum("copies").alias("rows"))
    ahead = totals.select("bucket", (F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows")).alias("ahead"))
    within = F.sum("copies").over(Window.partitionBy("bucket").orderBy("order", *columns).rowsBetween(Window.unboundedPreceding, 0))
    ranges = placed.withColumn("end", within).join(ahead, "bucket").withColumn("end", F.col("end") + F.col("ahead")).withColumn("begin", F.col("end") - F.col("copies"))

    size, longer = m // batches, m % batches  # the first batches have one row more
    edge = longer * (size + 1)
    batch_of = lambda at: F.when(at < edge, F.floor(at / (size + 1))).otherwise(longer + F.floor((at - edge) / size))
    start_of = lambda batch: batch * size + F.least(batch, F.lit(longer))
    spread = ranges.withColumn("batch", F.explode(F.sequence(batch_of(F.col("begin")), batch_of(F.col("end") - 1))))
    batch = F.col("batch")
    return spread.select("batch", *columns, (F.least("end", start_of(batch + 1)) - F.greatest("begin", start_of(batch))).alias("copies"))


def pass_map(batched: DataFrame, features: list[str], label: str, batches: int, alpha: float) -> np.ndarray:
    """What one pass of mini-batch updates does to the parameters, as one matrix.

    An update by a batch is an affine map of the parameters, given by the batch's sums.  Maps
    combine by matrix products, so runs of consecutive batches are combined on the executors,
    and only one matrix for each run reaches the driver.  The result is that of updating batch
    by batch.  It applies to the parameters, the intercept first, followed by a 1.
    """
    z = [F.lit(1.0), *(F.col(f) for f in features)]
    d, weight = len(z), F.col("copies")
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = batched.groupBy("batch").agg(
        F.sum("copies").alias("n"),
        *(F.sum(weight * z[i] * z[j]).alias(f"s_{i}_{j}") for i, j in pairs),
        *(F.sum(weight * z[i] * F.col(label)).alias(f"t_{i}") for i in range(d)),
    )
    run = math.ceil(math.sqrt(batches))

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("batch")
        maps = np.zeros((len(pdf), d + 1, d + 1))
        scale = alpha / pdf["n"].to_numpy(dtype=float)
        for i, j in pairs:
            maps[:, i, j] = maps[:, j, i] = -scale * pdf[f"s_{i}_{j}"]
        for i in range(d):
            maps[:, i, d] = scale * pdf[f"t_{i}"]
        whole = np.eye(d + 1)
        for one in maps + np.eye(d + 1):
            whole = one @ whole
        return pd.DataFrame({"run": [pdf["batch"].iloc[0] // run], "map": [whole.ravel()]})

    rows = sums.groupBy(F.floor(F.col("batch") / run)).applyInPandas(combine, "run long, map array<double>").collect()
    whole = np.eye(d + 1)
    for row in sorted(rows):
        whole = np.reshape(row["map"], (d + 1, d + 1)) @ whole
    return whole


def multifeature_minibatch_descent(
    df: DataFrame, features: list[str], label: str, alpha: float = 0.1, batch_size: int = 256, least_updates: int = 1000, seed: int = 0
) -> list[tuple[int, int, list[float], float]]:
    """``(pass_no, updates, theta, cost)`` of mini-batch descent from zeros on standardized columns.

    Examples are the rows without a null in these columns.  A pass uses each once, in batches of
    ``batch_size`` or a little less; there are as many passes as ``least_updates`` take.
    """
    mo = feature_moments(df, features, label)
    columns, sd = [*features, label], np.sqrt(np.diag(mo.cov))
    scaled = df.dropna(subset=columns).select(
        *(((F.col(c) - float(mean)) / float(s) if s > 0 else F.lit(0.0)).alias(c) for c, mean, s in zip(columns, mo.means, sd))
    )
    batches = math.ceil(mo.m / batch_size)
    once = pass_map(number_batches(scaled, columns, mo.m, batches, seed), features, label, batches, alpha)
    cost = standard_cost(mo)
    theta, history = np.append(np.zeros(len(columns)), 1.0), []
    for number in range(math.ceil(least_updates / batches) + 1):
        history.append((number, number * batches, theta[:-1].tolist(), cost(theta[:-1])))
        theta = once @ theta
    return history
