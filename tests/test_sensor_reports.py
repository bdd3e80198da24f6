"""Sensor reports equal DuckDB over the tables, and small cases worked out by hand."""

import os
from datetime import datetime, timedelta

import pytest

from tests.oracle import assert_same_rows
from tidewell.operators import readings
from tidewell.plans import sensors as plans

CASES = [
    (plans.lateness_bound_report, plans.LATENESS_BOUND_REPORT_SQL, ["bound_seconds"]),
    (plans.faulty_readings, plans.FAULTY_READINGS_SQL, ["timestamp", "sensor_id", "temperature"]),
    (plans.alert_episodes, plans.ALERT_EPISODES_SQL, ["sensor_id", "episode_start"]),
]
START = datetime(2024, 4, 22, 23, 0)


def at(seconds):
    return START + timedelta(seconds=seconds)


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sensor_report_matches_duckdb(spark, data_root, job, sql, keys, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, keys)


def test_lateness_counts_only_earlier_arrivals(spark):
    rows = [(at(100), at(0)), (at(40), at(0)), (at(90), at(1)), (at(39), at(500)), (None, at(2)), (at(100), at(501))]
    table = spark.createDataFrame(rows, "timestamp timestamp, arrived_at timestamp")
    assert sorted(map(tuple, readings.late_arrivals(table, (0, 10, 60, 61)).collect())) == [(0, 2, 0.4), (10, 1, 0.2), (60, 1, 0.2), (61, 0, 0.0)]
    assert sorted(map(tuple, readings.late_arrivals(table.limit(0), (0, 10)).collect())) == [(0, 0, None), (10, 0, None)]


def test_neighbours_cross_slices_and_repeats_count_once(spark):
    # Made-up readings: midnight is the edge of a slice; exactly one hour away is still near.
    rows = [(at(0), "a", 20.0), (at(3600), "a", 40.0), (at(7200), "a", 21.0), (at(7200), "a", 21.0), (at(10801), "a", 60.0), (at(3600), " a", 90.0), (None, "a", 1.0)]
    table = spark.createDataFrame(rows, "timestamp timestamp, sensor_id string, temperature float")
    found = {(r.timestamp, r.sensor_id): (r.local_median, r.faulty) for r in readings.mark_faulty(table).collect()}
    assert found == {
        (at(0), "a"): (30.0, False), (at(3600), "a"): (21.0, True), (at(7200), "a"): (30.5, False),
        (at(10801), "a"): (60.0, False), (at(3600), " a"): (90.0, False),
    }


def test_sound_and_faulty_readings_make_up_the_table(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    faulty = plans.faulty_readings(spark, folder, f"{scratch}/sound")
    sound = spark.read.parquet(f"{scratch}/sound")
    given = spark.read.parquet(f"{folder}/sensor_readings.parquet").select(sound.columns).dropna().distinct()
    assert sound.union(faulty.select(sound.columns)).exceptAll(given).isEmpty()
    assert sound.count() + faulty.count() == given.count()


def test_alert_over_several_days_is_one_episode(spark):
    day = 86_400
    reports = [(at(0), 7, "ok"), (at(60), 7, " Alerte"), (at(60), 7, "OK"), (at(day), 7, "ALERTE"), (at(2 * day), 7, None), (at(3 * day), 7, "OK"), (at(4 * day), 7, "alerte")]
    taken = [(at(59), "7", 1.0), (at(60), "7", 2.0), (at(2 * day), "7", 4.0), (at(2 * day), "7", None), (at(3 * day), "7", 9.0), (at(60), "07", 5.0)]
    changes = readings.alert_changes(spark.createDataFrame(reports, "timestamp timestamp, sensor_id int, status string"))
    found = readings.alert_episodes(spark.createDataFrame(taken, "timestamp timestamp, sensor_id string, temperature float"), changes)
    assert sorted(map(tuple, found.collect())) == [("7", at(60), at(3 * day), 3, 3.0, 4.0), ("7", at(4 * day), None, 0, None, None)]


def test_many_sensors_share_a_call_and_cross_batches(spark):
    rows = [(at(600 * k), f"s{n}", 35.0 if k == n else 20.0) for n in range(30) for k in range(n + 1)]
    table = spark.createDataFrame(rows, "timestamp timestamp, sensor_id string, temperature float")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        marked = readings.mark_faulty(table)
        found = sorted((r.timestamp, r.sensor_id, r.local_median, r.faulty) for r in marked.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    # The last reading of each sensor is off, but the first two sensors have too few readings to tell.
    median = {"s0": 35.0, "s1": 27.5}
    want = [(t, s, median.get(s, 20.0), v == 35.0 and s not in median) for t, s, v in rows]
    assert found == sorted(want)
    assert "FlatMapGroupsInPandas" not in marked._jdf.queryExecution().toString()
