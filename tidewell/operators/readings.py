"""Sensor readings over whole tables: late arrivals, outliers and what was measured during alerts.

Each operator cuts time into slices, so that a sensor with a large part of all readings is
spread over many tasks.  What a slice needs of its neighbours is copied to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pandas.api.indexers import BaseIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.text import strip_white_space
from tidewell.operators.joins import status_in_force

LATENESS_BOUNDS = (0, 10, 60, 120, 600, 3_600, 21_600, 86_400, 172_800)
ALERT = "ALERTE"
DAY = 86_400


def late_arrivals(readings: DataFrame, bounds: tuple[int, ...] = LATENESS_BOUNDS, slice_seconds: int = 60) -> DataFrame:
    """``bound_seconds``, ``late_readings`` and ``late_share``: what a stream with each lateness bound would miss.

    A reading's lateness is how far its ``timestamp`` lies behind the greatest one that
    arrived before it (``arrived_at``), or 0.  Readings without a timestamp are left out; those
    that arrive at one moment do not affect each other.  The share is null without readings.

    The greatest timestamp before a slice of arrival time is found among one row per slice.
    """
    seen = (
        readings.where("timestamp is not null")
        .groupBy(F.unix_micros("arrived_at").alias("arrived"), F.unix_micros("timestamp").alias("taken")).agg(F.count("*").alias("n"))
        .withColumn("slice", F.floor(F.col("arrived") / (slice_seconds * 1_000_000)))
    )
    newest = seen.groupBy("slice").agg(F.max("taken").alias("newest"))
    earlier = newest.select("slice", F.max("newest").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    so_far = F.max("taken").over(Window.partitionBy("slice").orderBy("arrived").rangeBetween(Window.unboundedPreceding, -1))
    late = seen.withColumn("so_far", so_far).join(earlier, "slice").select("n", (F.greatest("so_far", "earlier") - F.col("taken")).alias("late"))
    counts = late.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("all"),
        F.array(*(
            F.struct(F.lit(b).cast("long").alias("bound_seconds"), F.coalesce(F.sum(F.when(F.col("late") > b * 1_000_000, F.col("n"))), F.lit(0)).alias("late_readings"))
            for b in bounds
        )).alias("bounds"),
    )
    return counts.select("all", F.inline("bounds")).select("bound_seconds", "late_readings", F.try_divide("late_readings", "all").alias("late_share"))


class _Neighbours(BaseIndexer):
    """Windows of all rows at most ``reach`` before or after each of the sorted ``times``."""

    def get_window_bounds(self, num_values=0, min_periods=None, center=None, closed=None, step=None):
        return np.searchsorted(self.times, self.times - self.reach, "left"), np.searchsorted(self.times, self.times + self.reach, "right")


def mark_faulty(readings: DataFrame, reach_seconds: int = 3600, least: int = 3, most_off: float = 10.0, slice_seconds: int = 14_400) -> DataFrame:
    """Distinct ``timestamp``, ``sensor_id`` and ``temperature`` with ``local_median`` and ``faulty``.

    ``local_median`` is the median temperature of the sensor's readings at most
    ``reach_seconds`` before or after, the reading itself included.  A reading is faulty if
    these are at least ``least`` and it lies more than ``most_off`` from their median.  Rows
    with a null in any of the three columns are left out.

    A task goes through the readings of many sensors and slices, each with ``reach_seconds``
    around it, in order, and holds little more than the longest of them.
    """
    columns = ["timestamp", "sensor_id", "temperature"]
    slice_of = lambda seconds: F.floor((F.unix_seconds("timestamp") + seconds) / slice_seconds)
    distinct = readings.select(*columns).dropna().distinct().withColumn("micros", F.unix_micros("timestamp"))
    # One second more on either side, as the slices go by whole seconds.
    near = distinct.withColumn("slice", F.explode(F.sequence(slice_of(-reach_seconds - 1), slice_of(reach_seconds + 1))))
    length, reach = slice_seconds * 1_000_000, reach_seconds * 1_000_000

    def medians(rows: pd.DataFrame, first: np.ndarray) -> pd.DataFrame:
        # The slices are laid out one after another, too far apart to be neighbours.
        times = rows["micros"].to_numpy() - rows["slice"].to_numpy() * length + np.cumsum(first) * (length + 4 * reach + 10_000_000)
        windows = _Neighbours(times=times, reach=reach)
        start, end = windows.get_window_bounds()
        rows = rows.assign(local_median=rows["temperature"].astype("float64").rolling(windows, min_periods=1).median())
        rows["faulty"] = (end - start >= least) & ((rows["temperature"] - rows["local_median"]).abs() > most_off)
        return rows.loc[rows["micros"] // length == rows["slice"], ["micros", "sensor_id", "temperature", "local_median", "faulty"]]

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, last = [], None  # pieces of the slice that may go on in the next batch
        for rows in batches:
            if not len(rows):
                continue
            sensor, part = rows["sensor_id"].to_numpy(), rows["slice"].to_numpy()
            first = np.append((sensor[0], part[0]) != last, (sensor[1:] != sensor[:-1]) | (part[1:] != part[:-1]))
            last = sensor[-1], part[-1]
            if first.any():
                cut = np.flatnonzero(first)[-1]
                held.append((rows[:cut], first[:cut]))
                yield medians(pd.concat([r for r, _ in held], ignore_index=True), np.concatenate([f for _, f in held]))
                held, rows, first = [], rows[cut:], first[cut:]
            held.append((rows, first))
        if held:
            yield medians(pd.concat([r for r, _ in held], ignore_index=True), np.concatenate([f for _, f in held]))

    ordered = near.select("micros", "sensor_id", "temperature", "slice").repartition("sensor_id", "slice").sortWithinPartitions("sensor_id", "slice", "micros")
    marked = ordered.mapInPandas(mark, "micros long, sensor_id string, temperature float, local_median double, faulty boolean")
    return marked.select(F.timestamp_micros("micros").alias("timestamp"), "sensor_id", "temperature", "local_median", "faulty")


def alert_changes(statuses: DataFrame, alert: str = ALERT) -> DataFrame:
    """``sensor_id`` (text), ``timestamp`` and ``alert`` of the reports at which a sensor enters or leaves alert.

    Statuses are compared without surrounding white space and in upper case.  Of several
    reports at one time, one in alert is enough.  Reports without a time, a sensor or a
    status are left out.  Reports that change nothing are dropped day by day, and only then
    are a sensor's days put side by side.
    """
    status = F.upper(strip_white_space("status"))
    reports = (
        statuses.where(F.col("timestamp").isNotNull() & F.col("sensor_id").isNotNull() & (status != ""))
        .groupBy(F.col("sensor_id").cast("string").alias("sensor_id"), "timestamp").agg(F.max(status == alert).alias("alert"))
        .withColumn("day", F.floor(F.unix_seconds("timestamp") / DAY))
    )
    for parts in (["sensor_id", "day"], ["sensor_id"]):
        before = F.lag("alert").over(Window.partitionBy(*parts).orderBy("timestamp"))
        reports = reports.withColumn("before", before).where(~F.col("alert").eqNullSafe(F.col("before"))).drop("before")
    return reports.drop("day")


def alert_episodes(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Start and end of every alert, with the number, mean and maximum of the readings taken during it.

    ``changes`` is the result of ``alert_changes``.  An alert ends with the first report out of
    alert, which it does not include; ``episode_end`` is null if there is none.
    """
    following = F.lead("timestamp").over(Window.partitionBy("sensor_id").orderBy("timestamp"))
    episodes = changes.withColumn("episode_end", following).where("alert").select("sensor_id", F.col("timestamp").alias("episode_start"), "episode_end")
    states = changes.select("timestamp", "sensor_id", F.lit(None).cast("timestamp").alias("arrived_at"), F.col("alert").alias("status"))
    measured = (
        status_in_force(readings.select("timestamp", "sensor_id", "temperature"), states).where("status")
        .groupBy("sensor_id", F.col("status_ts").alias("episode_start"))
        .agg(F.count("*").alias("readings"), F.avg("temperature").alias("avg_temperature"), F.max("temperature").alias("max_temperature"))
    )
    return episodes.join(measured, ["sensor_id", "episode_start"], "left").select(
        "sensor_id", "episode_start", "episode_end", F.coalesce("readings", F.lit(0)).alias("readings"), "avg_temperature", "max_temperature"
    )
