"""Shared helpers for comparing Spark results with DuckDB over the same tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

TABLES = (
    "role_roster",
    "score_template",
    "consume_log",
    "evolve_log",
    "dungeon_log",
    "mission_log",
    "session_log",
    "payment_log",
    "consume_archive",
    "evolve_archive",
    "dungeon_archive",
    "mission_archive",
    "session_archive",
    "payment_archive",
)


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, from ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_records(base_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    table = con.execute(sql).to_arrow_table()
    return table.to_pylist()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, _dt.datetime):
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (list, tuple)) and getattr(v, "ndim", 0) == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def normalize_rows(rows, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, normalize_rows([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(base_dir: str, sql: str, columns) -> list[tuple]:
    return normalize_rows(duckdb_records(base_dir, sql), columns)


def assert_same_rows(df, base_dir: str, sql: str) -> None:
    cols, got = spark_rows(df)
    want = duck_rows(base_dir, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
