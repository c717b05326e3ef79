"""Customer joins that do not repeat lines, and territory attribution, on made-up rows."""

import pytest

from salescope.operators.enrich import attribute_territory, current_customer_rows, join_customer_snapshot
from salescope.plans import reports
from tests.star_fixture import SCOPE, build_star

# Made-up monthly snapshots: customer 1 moved from G1 to G2 in February and has two conflicting
# January rows; customer 2 only has a January row.
SNAPSHOTS = [
    (1, "202501", "D1", "G1", "C1", "U1"),
    (1, "202501", "D1", "G1", "C0", "U1"),
    (1, "202502", "D1", "G2", "C1", "U1"),
    (2, "202501", "D1", "G1", None, "U2"),
]
SCHEMA = "cliente_id bigint, mes string, direccion string, gerencia string, centro string, unidad_negocio_revenue_volumen_meta string"


def test_current_row_is_latest_month_then_greatest_attributes(spark):
    customers = spark.createDataFrame(SNAPSHOTS, SCHEMA)
    rows = {r.cliente_id: (r.mes, r.gerencia, r.centro) for r in current_customer_rows(customers).collect()}
    assert rows == {1: ("202502", "G2", "C1"), 2: ("202501", "G1", None)}


@pytest.mark.parametrize("broadcast_rows", [None, "0"])
def test_join_modes_never_repeat_lines(spark, broadcast_rows):
    if broadcast_rows is not None:
        spark.conf.set("salescope.broadcastMaxRows", broadcast_rows)
    try:
        _check_join_modes(spark)
    finally:
        spark.conf.unset("salescope.broadcastMaxRows")


def _check_join_modes(spark):
    customers = spark.createDataFrame(SNAPSHOTS, SCHEMA)
    lines = spark.createDataFrame(
        [(1, "202501"), (1, "202502"), (2, "202502"), (3, "202501")], "cliente_id bigint, mes string"
    )
    fields = {"gerencia_cliente": "gerencia", "centro": "centro"}
    same = {(r.cliente_id, r.mes): (r.gerencia_cliente, r.centro) for r in join_customer_snapshot(lines, customers, "same_month", fields).collect()}
    assert same == {
        (1, "202501"): ("G1", "C1"),
        (1, "202502"): ("G2", "C1"),
        (2, "202502"): (None, None),
        (3, "202501"): (None, None),
    }
    latest = join_customer_snapshot(lines, customers, "latest", fields)
    assert latest.count() == 4
    assert {r.cliente_id: r.gerencia_cliente for r in latest.collect()} == {1: "G2", 2: "G1", 3: None}
    fixed = join_customer_snapshot(lines, customers, "202501", fields)
    assert {r.cliente_id: r.gerencia_cliente for r in fixed.collect()} == {1: "G1", 2: "G1", 3: None}


def test_attribute_territory_swaps_the_pair(spark):
    customers = spark.createDataFrame(SNAPSHOTS, SCHEMA)
    lines = spark.createDataFrame(
        [(1, "D9", "G9", "D8", "G8")], "cliente_id bigint, direccion string, gerencia string, direccion_historia string, gerencia_historia string"
    )
    assert attribute_territory(lines, None, "historia").select("direccion", "gerencia").first() == ("D8", "G8")
    assert attribute_territory(lines, customers, "current").select("direccion", "gerencia").first() == ("D1", "G2")


def test_current_customer_report_counts_each_line_once(spark):
    star = build_star(spark, repeat_customer_one=True)
    literal = reports.brand_pack_monthly(star, SCOPE)
    current = reports.brand_pack_monthly(star, SCOPE, customer_rows="latest")
    assert (_cases(literal), _cases(current)) == (80, 40)


def _cases(report):
    key = ("G1", "Venta", 1, "2025", "01")
    return [r.CF for r in report.collect() if (r.gerencia, r.agrupador, r.material_id, r.ano, r.mes) == key][0]
