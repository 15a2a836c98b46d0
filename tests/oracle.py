"""Compare a job's rows with the rows of its SQL statement run in DuckDB."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["trade_lines", "company_lines", "posts", "sentence_scores", "word_weights",
          "chat_events", "training_texts", "topic_records", "kv_store", "kv_writes", "courses"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", v.astimezone(timezone.utc).replace(tzinfo=None).isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (bytes, bytearray)):
        return ("b", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("r", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    if hasattr(v, "isoformat"):
        return ("d", v.isoformat())
    return ("v", v)


def _key(row):
    return tuple(("f", round(x[1], 6)) if x[0] == "f" else x for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol) or a[1] == b[1]
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_tol) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, rel: float = 1e-9) -> int:
    """Assert equal column names and equal multisets of rows; return the count."""
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want_cols, want_raw = duckdb_rows(sql, folder)
    want = [tuple(_norm(v) for v in r) for r in want_raw]
    assert got_cols == want_cols, (got_cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(x, y, rel) for x, y in zip(g, w)), (g, w)
    return len(got)
