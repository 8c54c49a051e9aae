"""Run reference SQL in DuckDB and compare results with Spark DataFrames."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("universe", "statement_files", "statement_lines", "quotes", "index_levels",
          "bot_updates", "bot_routes", "dialogue_lines")


def duck(base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _canon(v.item(), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return str(v)


def rows_of_spark(df, digits=9):
    return sorted((tuple(_canon(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns, digits=9):
    rel = con.execute(f"SELECT {', '.join(f'\"{c}\"' for c in columns)} FROM ({sql})")
    return sorted((tuple(_canon(x, digits) for x in r) for r in rel.fetchall()), key=repr)


def assert_same(spark_df, con, sql, digits=9):
    cols = spark_df.columns
    got = rows_of_spark(spark_df, digits)
    want = rows_of_duck(con, sql, cols, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w, digits)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def _close(a, b, digits):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=10 ** -(digits - 2), abs_tol=10 ** -(digits - 1)):
                return False
        elif x != y:
            return False
    return True
