"""Compare a Spark DataFrame with the rows of a DuckDB query, as unordered bags."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ["payments", "tx_lines", "scores", "payment_events", "source_files", "output_files", "done_ledger", "stage_log"]


def duck_rows(sql: str, data_dir: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df: DataFrame, sql: str, data_dir: str, digits: int = 9) -> None:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck_rows(sql, data_dir)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    s_bag, d_bag = bag(s_rows, digits), bag(d_rows, digits)
    only_s = s_bag - d_bag
    only_d = d_bag - s_bag
    assert not only_s and not only_d, (
        f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
        f"only in spark: {list(only_s.items())[:5]}; only in duckdb: {list(only_d.items())[:5]}"
    )
