"""Comparison of Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("user_visit_action", "user_info", "product_info", "city_info", "ads_log")


def duckdb_rows(sql: str, source: str, overrides: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the tables of ``source``.

    ``overrides`` replaces a table by a query over it; inside that query the
    original table is named ``<table>_source``.
    """
    overrides = overrides or {}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source, f"{name}.parquet")
        if os.path.exists(path):
            view = f"{name}_source" if name in overrides else name
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}')")
    for name, query in overrides.items():
        con.execute(f"CREATE VIEW {name} AS {query}")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (int,)) or type(value).__name__.startswith("int"):
        return int(value)
    if type(value).__name__.startswith("float"):
        return float(value)
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v) for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    columns = df.columns
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    rows = sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v) for v in r))
    return columns, rows


def assert_matches_sql(df, sql: str, source: str, overrides: dict[str, str] | None = None) -> int:
    columns, got = spark_rows(df)
    expected_columns, raw = duckdb_rows(sql, source, overrides)
    assert expected_columns == columns, (expected_columns, columns)
    expected = sorted(
        (tuple(_norm(v) for v in r) for r in raw),
        key=lambda r: tuple((v is None, str(type(v)), v) for v in r),
    )
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
        )
    return len(got)
