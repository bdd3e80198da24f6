"""Log jobs against DuckDB over the project tables, including the odd copy."""

import os

import pytest

from tests.oracle import assert_same_rows
from tidewell.plans import logs as plans

CASES = [
    (plans.path_hits, plans.PATH_HITS_SQL, ["path"]),
    (plans.path_hits_streaming, plans.PATH_HITS_SQL, ["path"]),
    (plans.path_hits_lookup, plans.PATH_HITS_LOOKUP_SQL, ["path"]),
    (plans.path_hits_lenient, plans.PATH_HITS_LENIENT_SQL, ["path"]),
    (plans.top_path, plans.TOP_PATH_SQL, ["path"]),
    (plans.client_hits, plans.CLIENT_HITS_SQL, ["client"]),
    (plans.client_hits_lookup, plans.CLIENT_HITS_LOOKUP_SQL, ["client"]),
    (plans.top_clients, plans.TOP_CLIENTS_SQL, ["client"]),
    (plans.grep_match_counts, plans.GREP_MATCH_COUNTS_SQL, ["match"]),
    (plans.merge_partial_counts, plans.MERGE_PARTIAL_COUNTS_SQL, ["key"]),
    (plans.client_visits, plans.CLIENT_VISITS_SQL, ["client", "visit_start"]),
    (plans.path_transitions, plans.PATH_TRANSITIONS_SQL, ["from_path", "to_path"]),
    (plans.hourly_traffic_report, plans.HOURLY_TRAFFIC_REPORT_SQL, ["hour"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_job_matches_duckdb(spark, data_root, job, sql, keys, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, keys)
