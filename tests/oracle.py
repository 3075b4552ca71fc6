"""Compare a Spark result with reference SQL run in an embedded DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["sheet_rows", "fx_quotes", "fiscal_docs", "customers", "customer_aliases",
          "categories", "category_rules", "exchange_rates", "duplicate_review",
          "review_decisions"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v else "nan")
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("d", decimal.Decimal(v).normalize())
    return ("v", v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(r):
    return tuple((t, "" if v is None else str(v)) for t, v in r)


def assert_matches(df, root: str, sql: str) -> None:
    cols, expected = rows_of_sql(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    got_s, exp_s = sorted(got, key=_key), sorted(expected, key=_key)
    for g, e in zip(got_s, exp_s):
        assert g == e, f"spark {g}\n  sql {e}"
