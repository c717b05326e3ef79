"""Commercial analyses on a few made-up lines whose figures are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from salescope.plans import commercial, monthly

COLUMNS = (
    "cliente_id long, material_id long, fecha_venta date, gerencia string, caja_fisica decimal(18,6), gsi decimal(18,6),"
    " descuento decimal(18,6), nr decimal(18,6), hl decimal(18,6), direccion string, estratificacion string,"
    " indicadores_comerciales int, agrupador string, direccion_historia string, gerencia_historia string,"
    " direccion_venta string, gerencia_venta string"
)


def lines(spark, *rows, historia="H", venta="V"):
    """Rows of (customer, material, day, gerencia, cases, gross, discount, net)."""
    return spark.createDataFrame(
        [
            (c, m, dt.date.fromisoformat(day), g, *(None if v is None else Decimal(v) for v in amounts), Decimal(1),
             "PE Dir Centro Orient", "Cervezas", 1, "Venta", "DH", historia, "DV", venta)
            for c, m, day, g, *amounts in rows
        ],
        COLUMNS,
    )


def test_lifecycle_follows_each_customer_through_the_months(spark):
    sales = lines(
        spark,
        (1, 1, "2024-12-05", "G", 1, 10, 0, 10),
        (1, 1, "2025-01-31", "G", 1, 10, 0, 20),
        (1, 1, "2025-04-01", "G", 1, 10, 0, 40),
        (2, 1, "2025-01-01", "G", 1, 10, 0, 5),
        (2, 1, "2025-01-02", "G", 1, 10, 0, None),
        (3, 1, "2026-12-31", "G", 1, 10, 0, 7),
    )
    found = {(r.ano + r.mes, r.situacion): (r.clientes, r.NR) for r in commercial.customer_lifecycle(sales).collect()}
    assert found == {
        ("202501", "retenido"): (1, 20),
        ("202501", "nuevo"): (1, 5),
        ("202502", "perdido"): (2, 25),
        ("202504", "recuperado"): (1, 40),
        ("202505", "perdido"): (1, 40),
        ("202612", "nuevo"): (1, 7),
    }


def test_price_percentiles_are_prices_that_occur(spark):
    rows = [(c, 1, "2025-03-01", "G", 2, 2 * c + 2, -2) for c in range(1, 11)]
    no_price = [(11, 1, "2025-03-01", "G", 0, 5, 0), (12, 1, "2025-03-01", "G", 1, 5, None)]
    row = commercial.customer_price_dispersion(lines(spark, *[(*r, 0) for r in rows + no_price])).collect()
    assert [tuple(r) for r in row] == [("2025", "03", 1, 10, 1.0, 1.0, 5.0, 9.0, 10.0)]


def test_price_volume_and_mix_explain_the_change(spark):
    sales = lines(
        spark,
        (1, 1, "2025-01-01", "G", 10, 100, 0, 0),
        (1, 1, "2026-01-01", "G", 20, 240, 0, 0),
        (1, 2, "2025-01-01", "G", 10, 300, 0, 0),
        (1, 2, "2026-01-01", "G", 10, 310, -10, 0),
        (1, 3, "2026-01-01", "G", 1, 50, None, 0),
    )
    row = commercial.price_volume_mix(sales).collect()[0]
    assert tuple(row)[:8] == ("G", 2, 20, 30, 400, 540, 0, 50)
    assert tuple(row)[8:] == pytest.approx((1.5, 540 / 500, 500 / 600))


def test_coverage_counts_customers_once(spark):
    sales = lines(
        spark,
        (1, 1, "2025-01-01", None, 1, 1, 0, 0),
        (1, 1, "2025-01-09", None, 1, 1, 0, 0),
        (2, 2, "2025-01-01", None, 1, 1, 0, 0),
    )
    skus = spark.createDataFrame([(1, "A"), (1, "A"), (1, "a")], "sku long, marca string")
    found = {tuple(r)[2:] for r in commercial.brand_coverage(sales, skus).collect()}
    assert found == {(None, "A", 1, 2, 0.5), (None, "a", 1, 2, 0.5), (None, None, 1, 2, 0.5)}


@pytest.mark.parametrize(("basis", "pair"), [("at_sale", "G"), ("historia", "H"), ("venta", "V")])
def test_totals_fall_to_the_territory_of_the_basis(spark, basis, pair):
    sales = lines(spark, (1, 1, "2025-01-01", "G", 2, 10, -1, 9)).unionByName(
        lines(spark, (1, 1, "2025-01-02", "G", 3, 20, -2, 18), historia="H2", venta="V2")
    )
    found = {r.gerencia: r.CF for r in monthly.territory_basis_totals(sales, basis=basis).collect()}
    assert found == ({"G": 5} if basis == "at_sale" else {pair: 2, f"{pair}2": 3})


def test_growth_is_told_apart_from_moved_customers(spark):
    sales = lines(spark, (1, 1, "2025-01-01", "OLD", 1, 1, 0, 10), (1, 1, "2026-01-01", "NEW", 1, 1, 0, 15))
    columns = "cliente_id long, mes string, direccion string, gerencia string, centro string, unidad_negocio_revenue_volumen_meta string"
    customers = spark.createDataFrame([(1, "202601", "D", "OLD", "C", "U"), (1, "202602", "D", "NEW", "C", "U")], columns)
    found = {(r.basis, r.gerencia): (r.NR_actual, r.NR_anterior, r.var_nr) for r in commercial.territory_evolution(sales, customers).collect()}
    assert found == {
        ("at_sale", "OLD"): (None, 10, None),
        ("at_sale", "NEW"): (15, None, None),
        ("historia", "H"): (15, 10, 0.5),
        ("venta", "V"): (15, 10, 0.5),
        ("current", "NEW"): (15, 10, 0.5),
    }


def test_unclassified_products_are_reported_with_their_sales(spark):
    materials = spark.createDataFrame(
        [(1, dt.date(2025, 1, 5)), (1, dt.date(2025, 3, 5)), (2, dt.date(2025, 1, 9)), (3, None)], "material_id long, fecha_creacion date"
    )
    skus = spark.createDataFrame([(1,), (1,), (8,)], "sku long")
    sales = lines(spark, (1, 1, "2025-02-01", "G", 1, 9, 0, 0), (1, 2, "2025-02-02", "G", 1, 4, 0, 0), (1, 2, "2025-02-03", "G", 1, 4, 0, 0))
    found = {tuple(r) for r in commercial.sku_master_freshness(materials, skus, sales).collect()}
    assert found == {("202501", 2, 1, 1, Decimal(8), dt.date(2025, 2, 3)), (None, 1, 0, 0, None, None)}
