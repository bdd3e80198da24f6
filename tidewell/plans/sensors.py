"""Reports over whole tables of sensor readings and statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import readings
from tidewell.session import materialize, run_folder
from tidewell.sources.tables import read_table

READINGS, STATUSES = "sensor_readings", "sensor_statuses"


def lateness_bound_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many readings come too late for each lateness bound that a stream could set."""
    return readings.late_arrivals(read_table(spark, data_dir, READINGS))


def faulty_readings(spark: SparkSession, data_dir: str, sound: str | None = None) -> DataFrame:
    """Readings more than 10 degrees off what their sensor measured within an hour; the others go to ``sound``.

    Without ``sound`` they go to a new folder under the shared checkpoint folder.
    """
    out = run_folder(spark, "faulty_readings")
    marked = materialize(readings.mark_faulty(read_table(spark, data_dir, READINGS)), f"{out}/marked")
    marked.where("not faulty").select("timestamp", "sensor_id", "temperature").write.parquet(sound or f"{out}/sound")
    return marked.where("faulty").drop("faulty")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor's alerts from first to last report, with the temperatures read meanwhile."""
    # The changes are few and used three times.
    changes = materialize(readings.alert_changes(read_table(spark, data_dir, STATUSES)), f"{run_folder(spark, 'alert_episodes')}/changes")
    return readings.alert_episodes(read_table(spark, data_dir, READINGS), changes)


# DuckDB statements stating what the jobs above return, over views named like the tables.
LATENESS_BOUND_REPORT_SQL = f"""
    WITH r AS (SELECT epoch_us(timestamp) AS taken,
                      max(epoch_us(timestamp)) OVER (ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
               FROM sensor_readings WHERE timestamp IS NOT NULL)
    SELECT b::BIGINT AS bound_seconds, count(*) FILTER (newest - taken > b::BIGINT * 1000000)::BIGINT AS late_readings,
           count(*) FILTER (newest - taken > b::BIGINT * 1000000) / nullif(count(taken), 0) AS late_share
    FROM (SELECT unnest({list(readings.LATENESS_BOUNDS)}) AS b) LEFT JOIN r ON true GROUP BY b"""
FAULTY_READINGS_SQL = """
    WITH r AS (SELECT DISTINCT timestamp, sensor_id, temperature FROM sensor_readings
               WHERE timestamp IS NOT NULL AND sensor_id IS NOT NULL AND temperature IS NOT NULL),
    m AS (SELECT *, median(temperature::DOUBLE) OVER w AS local_median, count(*) OVER w AS n FROM r
          WINDOW w AS (PARTITION BY sensor_id ORDER BY timestamp RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR FOLLOWING))
    SELECT timestamp, sensor_id, temperature, local_median FROM m WHERE n >= 3 AND abs(temperature::DOUBLE - local_median) > 10"""
ALERT_EPISODES_SQL = """
    WITH s AS (SELECT sensor_id::VARCHAR AS sensor_id, timestamp,
                      upper(trim(status, chr(32) || chr(9) || chr(10) || chr(13) || chr(160))) AS status FROM sensor_statuses),
    t AS (SELECT sensor_id, timestamp, max(status = 'ALERTE') AS alert FROM s
          WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND status <> '' GROUP BY ALL),
    c AS (SELECT *, alert AND NOT coalesce(lag(alert) OVER w, false) AS starts,
                 min(CASE WHEN NOT alert THEN timestamp END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS episode_end
          FROM t WINDOW w AS (PARTITION BY sensor_id ORDER BY timestamp))
    SELECT c.sensor_id, c.timestamp AS episode_start, episode_end, count(r.timestamp)::BIGINT AS readings,
           avg(r.temperature::DOUBLE) AS avg_temperature, max(r.temperature) AS max_temperature
    FROM c LEFT JOIN sensor_readings r ON r.sensor_id = c.sensor_id AND r.timestamp >= c.timestamp
                                      AND (episode_end IS NULL OR r.timestamp < episode_end)
    WHERE starts GROUP BY ALL"""
