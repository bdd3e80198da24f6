"""Event-time windows per sensor, for batch and streaming DataFrames alike.

Windows are half-open [start, end) and aligned to the Unix epoch; a window exists only if
it holds a row, and rows without a timestamp fall in no window.  The key column is
compared exactly as given, and a null key is a group of its own.  Each operator returns
``window_start, window_end, <key>`` and its measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.numeric import half_away_cents_mean, round_half_away, to_cents
from tidewell.functions.text import strip_white_space

ALERT = "ALERTE"


def bound_lateness(df: DataFrame, delay: str, time_col: str = "timestamp") -> DataFrame:
    """Declare event time and how late a row may arrive (a watermark)."""
    return df.withWatermark(time_col, delay)


def _grouped(df: DataFrame, size: str, slide: str | None, time_col: str, key: str):
    window = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return df.where(F.col(time_col).isNotNull()).groupBy(window.alias("window"), F.col(key))


def _flatten(agg: DataFrame, key: str, measures: list) -> DataFrame:
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col(key),
        *measures,
    )


def _mean_of(agg_cents: str, agg_n: str):
    return half_away_cents_mean(F.col(agg_cents), F.col(agg_n))


def tumbling_avg(
    df: DataFrame,
    size: str = "1 minute",
    time_col: str = "timestamp",
    key: str = "sensor_id",
    value: str = "temperature",
) -> DataFrame:
    """Mean of the non-null values per key per fixed window, 2 decimals, half away from zero.

    The mean is exact: values are summed as whole hundredths and rounded with integer
    arithmetic, so the result does not depend on summation order or partitioning.
    """
    agg = _grouped(df, size, None, time_col, key).agg(
        F.sum(to_cents(F.col(value))).alias("_cents"), F.count(value).alias("_n")
    )
    return _flatten(agg, key, [_mean_of("_cents", "_n").alias("avg_temperature")])


def tumbling_sums(df: DataFrame, size: str = "1 minute", time_col: str = "timestamp", key: str = "sensor_id", value: str = "temperature") -> DataFrame:
    """Sum in hundredths (``cents``) and number (``n``) of the non-null values per key and window.

    Sums of parts of a table add up to those of the whole; ``mean_of_sums`` makes means of them.
    """
    agg = _grouped(df, size, None, time_col, key).agg(F.sum(to_cents(F.col(value))).alias("cents"), F.count(value).alias("n"))
    return _flatten(agg, key, [F.coalesce("cents", F.lit(0)).alias("cents"), "n"])


def mean_of_sums(sums: DataFrame, key: str = "sensor_id") -> DataFrame:
    """``tumbling_avg`` from sums over all its parts."""
    return sums.select("window_start", "window_end", key, _mean_of("cents", "n").alias("avg_temperature"))


def alert_windows(readings: DataFrame, statuses: DataFrame, size: str = "1 minute") -> DataFrame:
    """``alert_count`` and ``avg_temperature`` per sensor and window with a reading or an alert.

    An alert is a report whose status is ``ALERTE`` apart from case and white space around it.
    Both tables go through one aggregation instead of a join, so no alert counts twice and on
    streams neither side waits for the other.
    """
    alerts = statuses.where(F.upper(strip_white_space("status")) == ALERT)
    both = readings.select("timestamp", "sensor_id", "temperature", F.lit(0).alias("alert")).union(
        alerts.select("timestamp", F.col("sensor_id").cast("string"), F.lit(None).cast("float"), F.lit(1))
    )
    agg = _grouped(both, size, None, "timestamp", "sensor_id").agg(
        F.sum("alert").alias("alert_count"), F.sum(to_cents(F.col("temperature"))).alias("_cents"), F.count("temperature").alias("_n")
    )
    return _flatten(agg, "sensor_id", ["alert_count", _mean_of("_cents", "_n").alias("avg_temperature")])


def sliding_avg(
    df: DataFrame,
    size: str = "2 minutes",
    slide: str = "30 seconds",
    time_col: str = "timestamp",
    key: str = "sensor_id",
    value: str = "temperature",
) -> DataFrame:
    """Mean per key over overlapping windows of ``size`` starting every ``slide``.

    Each row lies in size / slide windows; Spark expands it within the scan stage and
    aggregates partially before the shuffle, so the shuffle carries one row per window,
    key and task.
    """
    agg = _grouped(df, size, slide, time_col, key).agg(
        F.sum(to_cents(F.col(value))).alias("_cents"), F.count(value).alias("_n")
    )
    return _flatten(agg, key, [_mean_of("_cents", "_n").alias("avg_temperature")])


def sliding_of_sums(sums: DataFrame, panes: int, key: str = "sensor_id") -> DataFrame:
    """``sliding_avg`` from the ``tumbling_sums`` of windows as long as its slide; each of its windows spans ``panes``."""
    length = F.col("window_end") - F.col("window_start")
    shifted = sums.select("window_start", length.alias("_slide"), key, "cents", "n", F.explode(F.sequence(F.lit(0), F.lit(panes - 1))).alias("_back"))
    start = F.col("window_start") - F.col("_slide") * F.col("_back")
    spans = shifted.select(start.alias("window_start"), (start + F.col("_slide") * panes).alias("window_end"), key, "cents", "n")
    return mean_of_sums(spans.groupBy("window_start", "window_end", key).agg(F.sum("cents").alias("cents"), F.sum("n").alias("n")), key)


def window_count_max(
    df: DataFrame,
    size: str = "30 seconds",
    time_col: str = "timestamp",
    key: str = "sensor_id",
    value: str = "temperature",
) -> DataFrame:
    """Row count (null values included) and largest non-null value, 2 decimals, per window."""
    agg = _grouped(df, size, None, time_col, key).agg(
        F.count(F.lit(1)).alias("event_count"), F.max(value).alias("_max")
    )
    return _flatten(
        agg, key, ["event_count", round_half_away(F.col("_max"), 2).alias("max_temperature")]
    )
