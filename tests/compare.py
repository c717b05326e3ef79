"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("dm_venta", "dm_cliente", "dm_material", "revenue_maestro_sku", "sku_carga", "venta_extracto")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, tables_dir: str, sql: str) -> int:
    """Assert the DataFrame and the SQL give the same columns and the same multiset of rows."""
    cols, expected = duck_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
