"""Jobs over the raw web access log (``access_lines``) and partial counts (``tally_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import logs, requests
from tidewell.session import default_state_partitions, materialize, run_folder
from tidewell.sources.streams import stream_table
from tidewell.sources.tables import table_path
from tidewell.sources.text import read_log_lines
from tidewell.streaming.sinks import read_latest_version, run_bounded, snapshot_stream

# The site's own origin, removed from the front of absolute request targets.
SITE_ORIGIN = "http://www.harbor-lane.test"
# Page pattern looked up among per-path counts.
PATH_PATTERN = "/index.html"
# Address pattern looked up among per-client counts.
CLIENT_PATTERN = "10.20.30.4"
# Distributed grep: a dot, two to four lower-case letters and a space.
GREP_REGEX = "\\.[a-z]{2,4} "


def _lines(spark: SparkSession, data_dir: str, name: str = "access_lines") -> DataFrame:
    return read_log_lines(spark, table_path(data_dir, name), fmt="parquet")


def _counts_with_text(spark: SparkSession, counts: DataFrame, key: str, label: str) -> DataFrame:
    """Keep the counts as a table and write them as sorted ``key<TAB>hits`` lines."""
    out = run_folder(spark, label)
    counts = materialize(counts, f"{out}/table")
    logs.write_counts(counts, key, f"{out}/lines")
    return counts


def path_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per file with the strict path grammar, also written as sorted text lines."""
    counts = logs.hits_by_path(_lines(spark, data_dir), origin=SITE_ORIGIN)
    return _counts_with_text(spark, counts, "path", "path_hits")


def run_path_hits_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    fmt: str = "text",
    glob: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Keep per-path hit counts current while log files arrive in ``folder``.

    Log files are read as a stream of lines (text files, or Parquet files with a ``value``
    column); the full counts replace the output table after every batch, and the
    checkpoint keeps the read files and the counts, so a restart reads only new files.
    """
    lines = stream_table(spark, folder, "value string", fmt=fmt, glob=glob)
    counts = logs.hits_by_path(lines, origin=SITE_ORIGIN)
    partitions = state_partitions or default_state_partitions(spark)
    run_bounded(snapshot_stream(counts, table, checkpoint, state_partitions=partitions))


def path_hits_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-path hit counts kept by a stream over the access log; equals ``path_hits``."""
    out = run_folder(spark, "path_hits_streaming")
    run_path_hits_stream(
        spark, data_dir, f"{out}/table", f"{out}/checkpoint", fmt="parquet",
        glob="access_lines.parquet",
    )
    return read_latest_version(spark, f"{out}/table", "path string, hits bigint")


def path_hits_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-path counts of the pages matching ``PATH_PATTERN`` as a regular expression."""
    counts = logs.hits_by_path(_lines(spark, data_dir), origin=SITE_ORIGIN)
    return logs.lookup(counts, "path", PATH_PATTERN, mode="regex")


def path_hits_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per file with the lenient grammar that allows spaces in paths."""
    return logs.hits_by_path(_lines(spark, data_dir), origin=SITE_ORIGIN, allow_spaces=True)


def top_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most requested file under the lenient grammar."""
    counts = logs.hits_by_path(_lines(spark, data_dir), origin=SITE_ORIGIN, allow_spaces=True)
    return logs.top_k(counts, "path", k=1)


def client_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per client, also written as sorted text lines."""
    counts = logs.hits_by_client(_lines(spark, data_dir))
    return _counts_with_text(spark, counts, "client", "client_hits")


def client_hits_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-client counts of the clients matching ``CLIENT_PATTERN`` as a regular expression."""
    counts = logs.hits_by_client(_lines(spark, data_dir))
    return logs.lookup(counts, "client", CLIENT_PATTERN, mode="regex")


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten clients sending the most lines."""
    return logs.top_k(logs.hits_by_client(_lines(spark, data_dir)), "client", k=10)


def grep_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each match of ``GREP_REGEX`` occurs across all lines."""
    return logs.count_matches(_lines(spark, data_dir), GREP_REGEX)


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the partial counts in ``tally_lines``, also written as sorted text lines."""
    counts = logs.merge_counts(_lines(spark, data_dir, "tally_lines"))
    return _counts_with_text(spark, counts, "key", "merge_partial_counts")


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every client, parted by more than thirty minutes without a request."""
    return requests.client_visits(requests.request_times(_lines(spark, data_dir)))


def path_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each file is requested right after another by the same client, within thirty minutes."""
    return requests.path_transitions(requests.page_views(_lines(spark, data_dir), SITE_ORIGIN))


def hourly_traffic_report(spark: SparkSession, data_dir: str, rejected: str | None = None) -> DataFrame:
    """Requests, clients, errors and bytes per hour; unreadable lines are written unchanged to ``rejected``.

    Without ``rejected`` they go to a new folder under the shared checkpoint folder.
    """
    parsed = requests.parse_requests(_lines(spark, data_dir))
    parsed.where(F.col("time").isNull()).select("value").write.parquet(rejected or f"{run_folder(spark, 'hourly_traffic_report')}/rejected")
    return requests.hourly_traffic(parsed)


# DuckDB statements stating what the jobs above return, over views named like the tables.
_WS = (
    "\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
_STRIPPED = f"regexp_replace(value, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _paths_sql(pattern: str) -> str:
    target = f"regexp_extract({_STRIPPED}, '{pattern}', 1)"
    origin = SITE_ORIGIN
    return f"""
    WITH t AS (SELECT {target} AS target FROM access_lines),
    p AS (SELECT CASE WHEN starts_with(target, '{origin}')
                      THEN substr(target, {len(origin) + 1}) ELSE target END AS path
          FROM t)
    SELECT path, count(*)::BIGINT AS hits FROM p
    WHERE regexp_replace(path, '^[{_WS}]+|[{_WS}]+$', '', 'g') <> ''
    GROUP BY path"""


PATH_HITS_SQL = _paths_sql('"(?:GET|POST) ([^ ]+) HTTP')
PATH_HITS_LENIENT_SQL = _paths_sql('"(?:GET|POST) ([^\\n]*?) HTTP')
PATH_HITS_LOOKUP_SQL = (
    f"SELECT * FROM ({PATH_HITS_SQL}) WHERE regexp_matches(path, '{PATH_PATTERN}')"
)
TOP_PATH_SQL = f"SELECT * FROM ({PATH_HITS_LENIENT_SQL}) ORDER BY hits DESC, path LIMIT 1"

CLIENT_HITS_SQL = f"""
    WITH s AS (SELECT {_STRIPPED} AS line FROM access_lines)
    SELECT regexp_extract(line, '^[^{_WS}]+', 0) AS client, count(*)::BIGINT AS hits
    FROM s WHERE line <> '' GROUP BY 1"""
CLIENT_HITS_LOOKUP_SQL = (
    f"SELECT * FROM ({CLIENT_HITS_SQL}) WHERE regexp_matches(client, '{CLIENT_PATTERN}')"
)
TOP_CLIENTS_SQL = f"SELECT * FROM ({CLIENT_HITS_SQL}) ORDER BY hits DESC, client LIMIT 10"

GREP_MATCH_COUNTS_SQL = f"""
    SELECT m AS match, count(*)::BIGINT AS hits
    FROM (SELECT unnest(regexp_extract_all(value, '{GREP_REGEX}')) AS m FROM access_lines)
    GROUP BY m ORDER BY hits DESC, match"""

MERGE_PARTIAL_COUNTS_SQL = f"""
    WITH f AS (SELECT string_split({_STRIPPED}, chr(9)) AS parts FROM tally_lines),
    c AS (SELECT parts[1] AS key,
                 regexp_replace(parts[2], '^[{_WS}]+|[{_WS}]+$', '', 'g') AS cnt
          FROM f WHERE len(parts) = 2 AND parts[1] <> '')
    SELECT key, sum(TRY_CAST(cnt AS BIGINT))::BIGINT AS hits FROM c
    WHERE regexp_full_match(cnt, '[+-]?[0-9]+') AND TRY_CAST(cnt AS BIGINT) IS NOT NULL
    GROUP BY key"""

_REQUEST_HEAD = f"^([^{_WS}]+) [^{_WS}]+ [^{_WS}]+ \\[([0-9]{{2}}/[A-Z][a-z]{{2}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}})\\]"
_LOG_TIME = "make_timestamp(epoch_us(try_strptime(p.stamp, '%d/%b/%Y:%H:%M:%S %z')))"
CLIENT_VISITS_SQL = f"""
    WITH s AS (SELECT regexp_extract({_STRIPPED}, '{_REQUEST_HEAD}', ['client', 'stamp']) AS p FROM access_lines),
    t AS (SELECT p.client AS client, {_LOG_TIME} AS time FROM s WHERE p.stamp <> ''),
    g AS (SELECT *, coalesce(time - lag(time) OVER w > INTERVAL 1800 SECOND, true)::INT AS new
          FROM t WHERE time IS NOT NULL WINDOW w AS (PARTITION BY client ORDER BY time)),
    v AS (SELECT *, sum(new) OVER (PARTITION BY client ORDER BY time) AS visit FROM g)
    SELECT client, min(time) AS visit_start, max(time) AS visit_end, count(*)::BIGINT AS requests
    FROM v GROUP BY client, visit"""
HOURLY_TRAFFIC_REPORT_SQL = f"""
    WITH s AS (SELECT regexp_extract({_STRIPPED}, '(?s){_REQUEST_HEAD} ".*?" ([0-9]{{3}}) ([0-9]+|-)( .*)?$',
                                     ['client', 'stamp', 'status', 'size']) AS p FROM access_lines),
    t AS (SELECT p.client AS client, {_LOG_TIME} AS time, p.status::INT AS status,
                 CASE p.size WHEN '-' THEN 0 ELSE p.size::HUGEINT END AS size FROM s WHERE p.stamp <> '')
    SELECT date_trunc('hour', time) AS hour, count(*)::BIGINT AS requests, count(DISTINCT client)::BIGINT AS clients,
           count(*) FILTER (status >= 400)::BIGINT AS errors, sum(size)::BIGINT AS bytes
    FROM t WHERE time IS NOT NULL GROUP BY 1"""
PATH_TRANSITIONS_SQL = f"""
    WITH s AS (SELECT regexp_extract({_STRIPPED}, '{_REQUEST_HEAD}', ['client', 'stamp']) AS p,
                      regexp_extract({_STRIPPED}, '"(?:GET|POST) ([^ ]+) HTTP', 1) AS target FROM access_lines),
    v AS (SELECT DISTINCT p.client AS client, {_LOG_TIME} AS time,
                 CASE WHEN starts_with(target, '{SITE_ORIGIN}') THEN substr(target, {len(SITE_ORIGIN) + 1}) ELSE target END AS path
          FROM s WHERE p.stamp <> ''),
    o AS (SELECT lag(path) OVER w AS from_path, path AS to_path, time - lag(time) OVER w <= INTERVAL 1800 SECOND AS near
          FROM v WHERE time IS NOT NULL AND regexp_replace(path, '^[{_WS}]+|[{_WS}]+$', '', 'g') <> ''
          WINDOW w AS (PARTITION BY client ORDER BY time, path))
    SELECT from_path, to_path, count(*)::BIGINT AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
    FROM o WHERE near AND from_path <> to_path GROUP BY from_path, to_path"""
