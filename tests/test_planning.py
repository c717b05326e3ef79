"""Baskets, forecasts and rules between amounts, on made-up lines and against plain versions."""

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations, product

import pytest

from salescope.operators import measure_rules as rules
from salescope.plans.baskets import product_affinity
from salescope.plans.forecast import volume_forecast

SALES = (
    "numero_documento_venta long, material_id long, fecha_venta date, gerencia string, hl decimal(18,6),"
    " agrupador string, estratificacion string, direccion string, indicadores_comerciales int"
)


def lines(spark, *rows):
    """Rows of (document, material, day, gerencia, hectolitres, movement)."""
    return spark.createDataFrame(
        [
            (d, m, dt.date.fromisoformat(day), g, None if hl is None else Decimal(hl), kind, "Cervezas", "PE Dir Centro Orient", 1)
            for d, m, day, g, hl, kind in rows
        ],
        SALES,
    )


def test_affinity_counts_each_product_once_per_document(spark):
    day = "2025-05-05"
    bought = [(1, 10), (1, 20), (1, 20), (2, 20), (2, 10), (3, 10), (4, 30), (5, 20), (5, 30), (5, 10)]
    sales = lines(spark, *[(d, m, day, "G", 1, "Venta") for d, m in bought], (3, 20, day, "G", 1, "Canje"))
    found = {(r.material_a, r.material_b): tuple(r)[2:] for r in product_affinity(sales).collect()}
    assert found == {
        (10, 20): (3, 4, 3, pytest.approx(3 * 5 / 12)),
        (10, 30): (1, 4, 2, pytest.approx(5 / 8)),
        (20, 30): (1, 3, 2, pytest.approx(5 / 6)),
    }
    assert product_affinity(sales.limit(0)).collect() == []


def monthly_lines(*, december=10, until="2026-09"):
    months = [f"{y}-{m:02d}" for y in (2024, 2025, 2026) for m in range(1, 13)]
    return [(1, 1, f"{m}-15", "G", december if m.endswith("12") else 10, "Venta") for m in months if m <= until]


def test_forecast_rests_on_earlier_lines_only(spark):
    past = monthly_lines(december=70)
    later = [(1, 1, "2026-11-02", "G", 99, "Venta"), (1, 1, "2026-10-01", "New", 5, "Venta"), (1, 1, "2026-01-01", None, None, "Venta")]
    found = {(r.gerencia, r.mes): (r.HL_previsto, r.HL_real, r.HL_anterior) for r in volume_forecast(lines(spark, *past, *later)).collect()}
    # A mean month of 15, halfway to a season of 10 and of 70.
    assert found == {
        ("G", "202610"): (pytest.approx(12.5), 0, 10),
        ("G", "202611"): (pytest.approx(12.5), 99, 10),
        ("G", "202612"): (pytest.approx(42.5), 0, 70),
        **{(None, m): (0, 0, 0) for m in ("202610", "202611", "202612")},
    }


def test_forecast_from_a_short_history_is_its_mean_month(spark):
    sales = lines(spark, (1, 1, "2026-07-01", "G", 6, "Venta"), (1, 1, "2026-09-30", "G", 3, "Venta"))
    assert {r.HL_previsto for r in volume_forecast(sales).collect()} == {3.0}
    assert volume_forecast(sales, "202607").collect() == []


def test_forecast_errs_less_than_the_year_before(spark, sf001):
    rows = volume_forecast(spark.read.parquet(f"{sf001}/dm_venta.parquet")).collect()
    forecast, before = (sum(abs(float(r[c]) - float(r.HL_real)) for r in rows) for c in ("HL_previsto", "HL_anterior"))
    assert forecast < before


def plain_rules(rows, names):
    """Every signed set of columns tried on every row, then the smallest ones kept."""
    valid = {}
    for size in range(1, 5):
        for columns in combinations(range(len(names)), size):
            for signs in product((1, -1), repeat=size - 1):
                sums = [
                    sum(s * row[c] for c, s in zip(columns, (1, *signs)))
                    for row in rows if all(row[c] is not None for c in columns)
                ]
                held = sum(total == 0 for total in sums)
                if sums and 100 * held >= 95 * len(sums):
                    text = names[columns[0]] + "".join(f" {'+' if s > 0 else '-'} {names[c]}" for c, s in zip(columns[1:], signs))
                    valid[text] = (set(columns), len(sums), held)
    return {t: (n, held) for t, (own, n, held) in valid.items() if not any(other < own for other, _, _ in valid.values())}


def test_rules_equal_a_plain_search(spark):
    rng = random.Random(5)
    names = ["gross", "excise", "discount", "net", "twin", "rare", "nothing", "free"]
    top = Decimal("999999999999.999999")
    rows = []
    for i in range(400):
        gross, excise, discount, free = (Decimal(rng.randint(-10**9, 10**9)).scaleb(-6) for _ in range(4))
        net = gross + excise + discount + (Decimal("0.000001") if i % 40 == 0 else 0)
        row = [gross, excise, discount, net, -net, free if i < 3 else None, Decimal(0 if i % 21 else 1), free]
        rows.append([None if rng.random() < 0.03 else v for v in row])
    rows += [[top] * 8, [-top] * 8, [None] * 8] + [rows[0]] * 5
    sales = spark.createDataFrame(rows, ", ".join(f"{n} decimal(18,6)" for n in names))
    found = {r.regla: (r.verificables, r.cumplen) for r in rules.measure_rules(sales).collect()}
    assert found == plain_rules(rows, names)
    assert "gross + excise + discount - net" in found
    assert rules.measure_rules(sales.limit(0)).collect() == []
