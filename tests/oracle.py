"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, np.ndarray):
        return tuple(_normal(v) for v in value.tolist())
    if isinstance(value, list):
        return tuple(_normal(v) for v in value)
    return value


def rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for record in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in record))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else repr(v)) for v in row)


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, keys: list[str], rel=1e-9, abs_tol=1e-9):
    """Spark rows equal DuckDB rows, matched on ``keys``, floats within tolerance."""
    got = spark_df.toPandas()
    want = duckdb_frame(data_dir, sql)
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    got_rows = rows(got, columns)
    want_rows = rows(want, columns)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    index = [columns.index(k) for k in keys]

    def key_of(r):
        return tuple(r[i] for i in index)

    if keys:
        want_by_key = {key_of(r): r for r in want_rows}
        assert len(want_by_key) == len(want_rows), "oracle keys are not unique"
        for r in got_rows:
            other = want_by_key.get(key_of(r))
            assert other is not None, f"unexpected row {r}"
            assert all(close(x, y, rel, abs_tol) for x, y in zip(r, other)), (r, other)
    else:
        got_sorted = sorted(got_rows, key=_key)
        want_sorted = sorted(want_rows, key=_key)
        for r, other in zip(got_sorted, want_sorted):
            assert all(close(x, y, rel, abs_tol) for x, y in zip(r, other)), (r, other)
