"""Compare a Spark result with DuckDB's answer to the SQL stated beside a job."""

from __future__ import annotations

import math
import os


def duck_rows(data_dir: str, sql: str, tables=("persons", "model_scores", "census_files")):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def normalize(rows, digits=9):
    return sorted(
        (tuple(_norm(v, digits) for v in r) for r in rows),
        key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t),
    )


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 9, ordered=False):
    """Compare a Spark result with DuckDB's answer to ``sql``: names, then values."""
    names, expected = duck_rows(data_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        got_n = [tuple(_norm(v, digits) for v in r) for r in got]
        exp_n = [tuple(_norm(v, digits) for v in r) for r in expected]
    else:
        got_n, exp_n = normalize(got, digits), normalize(expected, digits)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    for g, e in zip(got_n, exp_n):
        assert g == e, (g, e)
