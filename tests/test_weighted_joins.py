"""Joining master profiles with multiplicities gives exactly the sums of the literal left joins,
on random stars (generated for the test) with repeated master keys, NULL attributes, NULL
measures and orphan keys."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescope.operators.enrich import enrich_sales
from salescope.operators.filters import scope_sales
from salescope.plans import reports
from salescope.plans.scope import Scope, Star

SCOPE = Scope(start=dt.date(2025, 1, 1), end=dt.date(2025, 12, 31), territory="D1")
FACT = (
    "numero_documento_venta bigint, posicion_venta int, cliente_id bigint, material_id bigint, fecha_venta date, "
    "mes string, direccion string, gerencia string, agrupador string, estratificacion string, "
    "indicadores_comerciales int, hl decimal(18,6), caja_fisica decimal(18,6), caja_equivalente decimal(18,6), "
    "gsi decimal(18,6), excise decimal(18,6), descuento decimal(18,6), nr decimal(18,6)"
)

amount = st.one_of(st.none(), st.integers(-50, 50).map(Decimal))
label = st.sampled_from(["A", "B", None])
fact_row = st.tuples(
    st.integers(1, 4), st.integers(1, 4), st.sampled_from(["2025-01-10", "2025-02-10"]),
    st.sampled_from(["G1", "G2", None]), amount, amount,
)
customer_row = st.tuples(st.integers(1, 3), st.sampled_from(["202601", "202602"]), label, label)
material_row = st.tuples(st.integers(1, 3), label)
sku_row = st.tuples(st.integers(2, 4), label, label)


def build(spark, facts, customers, materials, skus) -> Star:
    rows = []
    for i, (cli, mat, day, ger, cf, gsi) in enumerate(facts):
        d = dt.date.fromisoformat(day)
        rows.append((i, 10, cli, mat, d, d.strftime("%Y%m"), "D1", ger, "Venta", "Cervezas", 1, cf, cf, cf, gsi, gsi, gsi, gsi))
    sales = spark.createDataFrame(rows, FACT)
    cust = spark.createDataFrame(customers, "cliente_id bigint, mes string, centro string, gerencia string")
    mats = spark.createDataFrame(materials, "material_id bigint, nombre string")
    sk = spark.createDataFrame(
        [(s, m, p, "Core", "SS") for s, m, p in skus], "sku bigint, marca string, pack string, kpi_premium string, ms_ss string"
    )
    return Star(sales=sales, customers=cust, materials=mats, skus=sk)


def literal(star: Star, grain):
    lines = enrich_sales(star, scope_sales(star.sales, SCOPE))
    out = lines.groupBy(*grain).agg(F.sum("caja_fisica").alias("CF"), F.sum("gsi").alias("GSI"))
    return sorted((tuple(r) for r in out.collect()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(fact_row, min_size=1, max_size=12),
    st.lists(customer_row, max_size=6),
    st.lists(material_row, max_size=4),
    st.lists(sku_row, max_size=4),
    st.sampled_from([None, "0"]),
)
def test_weighted_sums_equal_literal_join_sums(spark, facts, customers, materials, skus, broadcast_rows):
    star = build(spark, facts, customers, materials, skus)
    grain = ("gerencia", "centro", "marca")
    if broadcast_rows is not None:
        spark.conf.set("salescope.broadcastMaxRows", broadcast_rows)
    try:
        got = reports.priced_totals_at_grain(star, SCOPE, grain).select(*grain, "CF", "GSI").collect()
        size = reports.grain_size_any(star, SCOPE, grain).first().total_filas
    finally:
        spark.conf.unset("salescope.broadcastMaxRows")
    want = literal(star, grain)
    assert sorted((tuple(r) for r in got), key=repr) == want
    assert size == len(want)
