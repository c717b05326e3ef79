"""Key search, label suggestions, distributions, freshness and period sizes against plain counting."""

import datetime as dt
import os
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salescope import jobs
from salescope.operators import near_keys as near_key_module
from salescope.operators.audits import audit_date_columns, measure_distribution
from salescope.operators.labels import suggest_labels
from salescope.operators.near_keys import near_keys
from salescope.plans.period_sizes import EXACT_SIZES_SQL
from tests.compare import duck_rows
from tests.conftest import data_root


def brute_force_keys(rows, names, columns, width, share):
    rows = set(rows)
    found = {}
    for size in range(1, width + 1):
        for s in combinations(columns, size):
            n = len({tuple(r[names.index(c)] for c in s) for r in rows})
            if rows and n >= share * len(rows) and not any(set(k) <= set(s) for k in found):
                found[s] = n
    return {(", ".join(s), len(s), n, len(rows)) for s, n in found.items()}


@pytest.mark.parametrize("share", [1.0, 0.9, 0.5])
def test_near_keys_equal_brute_force(spark, share):
    names = ["doc", "pos", "text", "day", "flag"]
    rows = [(i // 4, i % 4, None if i % 3 else f"t{i % 50}", dt.date(2025, 1, 1 + i % 28), i % 2 == 0) for i in range(400)]
    rows += rows[:30] + [(i, 0, "x", None, None) for i in range(20)]
    table = spark.createDataFrame(rows, "doc int, pos int, text string, day date, flag boolean")
    assert {tuple(r) for r in near_keys(table, min_share=share).collect()} == brute_force_keys(rows, names, names, 3, share)
    assert near_keys(table.limit(0)).count() == 0


def test_near_keys_of_a_master(spark):
    table = jobs.read_named(spark, os.path.join(data_root(), "sf0.001"), "revenue_maestro_sku")
    rows = [tuple(r) for r in table.collect()]
    columns = ["sku", "marca", "agrupador_sku", "capacidad", "pack"]
    found = {tuple(r) for r in near_keys(table, columns, max_width=2).collect()}
    assert found == brute_force_keys(rows, table.columns, [c for c in table.columns if c in columns], 2, 0.99)


def test_labels_are_suggested_only_when_one_is_near(spark):
    said = {
        "VENTA": ("Venta", 0), "  venta ": ("Venta", 0), "Nota de Credito": ("Nota De Crédito", 0), "Nota De Crédito": ("Nota De Crédito", 0),
        "Vennta": ("Venta", 1), "Ve": (None, 3), "": (None, 5), "Venta": None, "Nota De Crédito": None, None: None,
    }
    rows = [(v, Decimal(2)) for v in said] + [("VENTA", None)]
    sales = spark.createDataFrame(rows, "agrupador string, gsi decimal(18,6)")
    found = {r.valor: r for r in suggest_labels(sales, {"agrupador": ("Venta", "Nota De Crédito")}).collect()}
    assert {v: (r.etiqueta, r.distancia) for v, r in found.items()} == {v: e for v, e in said.items() if e}
    assert (found["VENTA"].lineas, found["VENTA"].gsi) == (2, 2)
    tie = suggest_labels(spark.createDataFrame([("ac", None)], "k string, gsi decimal(18,6)"), {"k": ("ab", "ad")}).first()
    assert (tie.etiqueta, tie.distancia) == (None, 1)


def test_quantiles_stay_within_the_rank_error(spark):
    sales = jobs.read_named(spark, os.path.join(data_root(), "sf0.01"), "dm_venta").unionByName(
        spark.createDataFrame([("empty",)], "mes string"), allowMissingColumns=True
    )
    found = measure_distribution(sales).collect()
    columns = {r.columna for r in found}
    assert len(columns) == 22
    values = {}
    for row in sales.select("mes", *columns).collect():
        for c in columns:
            values.setdefault((row.mes, c), []).extend([] if row[c] is None else [float(row[c])])
    assert len(found) == len(values)
    for r in found:
        held = sorted(values[r.mes, r.columna])
        assert r.valores == len(held)
        if not held:
            assert r.minimo is r.p50 is r.maximo is None
            continue
        assert (r.minimo, r.maximo) == (held[0], held[-1])
        for name, p in {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}.items():
            assert r[name] in held
            assert sum(v < r[name] for v in held) <= (p + 0.01) * len(held)
            assert sum(v <= r[name] for v in held) >= (p - 0.01) * len(held)


def test_future_dates_never_make_a_table_look_fresh(spark):
    table = spark.sql(
        "select * from values (date'2025-01-01', timestamp'2025-01-09 23:30:00', null), (date'2025-02-01', timestamp'2025-01-10 00:00:01', null) as t(day, at, none)"
    ).withColumn("none", F.col("none").cast("date"))
    found = audit_date_columns({"t": table}, [("t", "day"), ("t", "at"), ("t", "none")], dt.date(2025, 1, 10), max_lag_days=3)
    assert [tuple(r) for r in found.collect()] == [
        ("t", "day", dt.date(2025, 1, 1), 9, True, 1), ("t", "at", dt.date(2025, 1, 10), 0, False, 0), ("t", "none", None, None, True, 0),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_period_sizes_lie_within_two_percent(spark, folder):
    tables = os.path.join(data_root(), folder)
    _, exact = duck_rows(tables, EXACT_SIZES_SQL)
    found = {(r.desde_mes, r.hasta_mes): r.total_filas_aprox for r in jobs.report_size_by_period(spark, tables).collect()}
    assert len(found) == len(exact) == 300
    for first, last, n in exact:
        assert abs(found[first, last] - n) <= 0.02 * n


def test_near_keys_deal_large_tables_to_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_key_module, "ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(near_key_module, "run_folder", lambda *_: str(tmp_path / "rows"))
    table = spark.range(2_000).selectExpr("id a", "id % 7 b", "id % 11 c")
    assert [tuple(r) for r in near_keys(table).collect()] == [("a", 1, 2_000, 2_000)]
    files = spark.read.parquet(str(tmp_path / "rows")).groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in files) < 200
