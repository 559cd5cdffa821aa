"""Helpers for the tests: run reference SQL in DuckDB over the same Parquet tables and compare
a Spark result with it as a multiset of rows (floats within a relative tolerance)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["bank_txn", "staff_roster", "deposit_account", "profits_account", "bank_customer",
          "currency_code", "cp_agreement", "bank_parameters", "ledger_entry", "trx_recording",
          "ol_collection"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, columns=None):
    assert len(spark_rows) == len(duck_rows), f"row count {len(spark_rows)} != {len(duck_rows)}"
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), f"column count {len(ra)} != {len(rb)}"
        for i, (x, y) in enumerate(zip(ra, rb)):
            name = columns[i] if columns else i
            assert _close(x, y), f"column {name}: {x!r} != {y!r}\nspark {ra}\nduck  {rb}"
