"""Helpers shared by the tests: DuckDB over the same Parquet files, and
bag-of-rows comparison."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("chat_history", "order_history", "tab_meta", "bot_events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_bag(df, cols=None) -> Counter:
    cols = cols or df.columns
    return bag(df.select(*cols).collect())


def sql_bag(con, sql: str, cols=None) -> Counter:
    rel = con.sql(sql)
    if cols:
        rel = rel.select(*cols)
    return bag(rel.fetchall())


def _alike(a: tuple, b: tuple) -> bool:
    """Equal rows, but for the last digits of floating-point numbers."""
    return len(a) == len(b) and all(
        math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y
        for x, y in zip(a, b)
    )


def assert_same(left: Counter, right: Counter, what: str = "") -> None:
    """Fail unless both hold the same rows equally often."""
    text = lambda row: [str(v) for v in row if not isinstance(v, float)] + [f"{v:.6g}" for v in row if isinstance(v, float)]
    only_left, only_right = (sorted((a - b).elements(), key=text) for a, b in ((left, right), (right, left)))
    for row in list(only_left):
        match = next((other for other in only_right if _alike(row, other)), None)
        if match is not None:
            only_left.remove(row)
            only_right.remove(match)
    if only_left or only_right:
        raise AssertionError(
            f"{what}: {len(only_left)} rows only in Spark, {len(only_right)} only in SQL;"
            f" e.g. {only_left[:2]} vs {only_right[:2]}"
        )
