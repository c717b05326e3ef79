"""Report semantics on a hand-built star, and properties on the real tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.operators.filters import filter_commercial
from salescope.plans import reports
from salescope.plans.scope import DEFAULT_SCOPE, Scope
from salescope.sources.tables import load_star
from tests.conftest import data_root
from tests.star_fixture import SCOPE, build_star

EXPECTED = {
    # (gerencia, agrupador, material_id, ano, mes): (CF, GSI, DSCTO, PTR_Base, Dscto_CF, PTR_Final)
    ("G1", "Venta", 1, "2025", "01"): (40, 700, -40, 17.5, -1.0, 16.5),
    ("G2", "Venta", 1, "2025", "01"): (5, 50, 0, 10.0, 0.0, 10.0),
    ("G1", "Nota De Crédito", 1, "2025", "01"): (0, -20, 0, None, None, None),
    ("G1", "Venta", 1, "2026", "01"): (4, 80, -8, 20.0, -2.0, 18.0),
    ("G1", "Venta", 9, "2026", "12"): (2, 40, None, 20.0, None, None),
}


def _by_key(df):
    out = {}
    for r in df.collect():
        out[(r.gerencia, r.agrupador, r.material_id, r.ano, r.mes)] = (
            r.CF, r.GSI, r.DSCTO, r.PTR_Base, r.Dscto_CF, r.PTR_Final
        )
    return out


def _dec(v):
    return None if v is None else Decimal(v)


@pytest.mark.parametrize("broadcast_rows", [None, "0"])
def test_brand_pack_monthly_hand_computed(spark, broadcast_rows):
    """Prices are ratios of sums, credit notes stay apart, zero cases give NULL prices, the
    period is inclusive, and unmatched lines keep NULL attributes; on both join strategies."""
    if broadcast_rows is not None:
        spark.conf.set("salescope.broadcastMaxRows", broadcast_rows)
    try:
        got = _by_key(reports.brand_pack_monthly(build_star(spark), SCOPE))
    finally:
        spark.conf.unset("salescope.broadcastMaxRows")
    assert set(got) == set(EXPECTED)
    for key, (cf, gsi, dscto, base, disc, final) in EXPECTED.items():
        g = got[key]
        assert g[:3] == (_dec(cf), _dec(gsi), _dec(dscto)), key
        for a, b in zip(g[3:], (base, disc, final)):
            assert (a is None and b is None) or a == pytest.approx(b), key


def test_grain_sizes_hand_computed(spark):
    star = build_star(spark)
    assert reports.monthly_grain_size(star, SCOPE).first().total_filas == 5
    # Lines 2 and 3 merge under the customers' shared current gerencia.
    assert reports.daily_grain_size(star, SCOPE).first().total_filas == 5
    empty = SCOPE.with_(territory="nowhere")
    assert reports.monthly_grain_size(star, empty).first().total_filas == 0
    assert reports.brand_pack_monthly(star, empty).count() == 0


def test_repeated_master_row_inflates_sums_not_prices(spark):
    star = build_star(spark, repeat_customer_one=True)
    got = _by_key(reports.brand_pack_monthly(star, SCOPE))
    cf, gsi, *_ , final = got[("G1", "Venta", 1, "2025", "01")]
    assert (cf, gsi) == (Decimal(80), Decimal(1400))
    assert final == pytest.approx(16.5)
    assert reports.monthly_grain_size(star, SCOPE).first().total_filas == 5


@pytest.fixture(scope="module")
def star001(spark):
    return load_star(spark, os.path.join(data_root(), "sf0.01"))


def test_grain_size_equals_report_rows(star001):
    assert reports.monthly_grain_size(star001).first().total_filas == reports.brand_pack_monthly(star001).count()


def test_both_join_strategies_agree(spark, star001):
    broadcast = reports.brand_pack_monthly(star001).collect()
    spark.conf.set("salescope.broadcastMaxRows", "0")
    try:
        shuffled = reports.brand_pack_monthly(star001).collect()
    finally:
        spark.conf.unset("salescope.broadcastMaxRows")
    assert sorted(map(repr, broadcast)) == sorted(map(repr, shuffled))


def test_kpi_modes_partition_the_fact(star001):
    s = star001.sales
    assert filter_commercial(s, "official").count() + filter_commercial(s, "excluded").count() == s.count()


def test_resumming_a_finer_grain_gives_the_coarser_one(star001):
    fine = reports.priced_totals_at_grain(star001, grain=("mes", "marca", "pack"))
    coarse = reports.priced_totals_at_grain(star001, grain=("mes",))
    resummed = fine.groupBy("mes").agg(F.sum("GSI").alias("GSI"), F.sum("CF").alias("CF"))
    got = {r.mes: (r.GSI, r.CF) for r in resummed.collect()}
    want = {r.mes: (r.GSI, r.CF) for r in coarse.collect()}
    assert got == want


def test_grand_totals_do_not_depend_on_territory_basis(spark, star001):
    from salescope.plans.monthly import territory_basis_totals

    totals = []
    for basis in ("at_sale", "historia", "venta", "current"):
        df = territory_basis_totals(star001.sales, star001.customers, basis)
        totals.append(df.agg(F.sum("lineas"), F.sum("GSI")).first())
    assert all(t == totals[0] for t in totals)


def test_approximate_sizes_are_close(star001):
    exact = reports.monthly_grain_size(star001).first().total_filas
    approx = reports.monthly_grain_size_approx(star001).first().total_filas_aprox
    assert abs(approx - exact) <= 0.02 * exact
    empty = DEFAULT_SCOPE.with_(territory="nowhere")
    assert reports.monthly_grain_size_approx(star001, empty).first().total_filas_aprox == 0.0


def test_approximate_active_customers_are_close(star001):
    from salescope.plans.monthly import active_customers_monthly, active_customers_monthly_approx

    exact = {(r.ano, r.mes, r.gerencia): r.clientes for r in active_customers_monthly(star001.sales).collect()}
    approx = {(r.ano, r.mes, r.gerencia): r.clientes_aprox for r in active_customers_monthly_approx(star001.sales).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approximate_profile_is_close(spark, star001):
    from salescope.operators.audits import profile_table, profile_table_approx

    exact = {r.columna: r for r in profile_table(star001.sales).collect()}
    approx = {r.columna: r for r in profile_table_approx(star001.sales).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        a = approx[c]
        assert (a.filas, a.nulos) == (e.filas, e.nulos)
        assert abs(a.distintos_aprox - e.distintos) <= 0.05 * e.distintos


def test_scope_requires_a_period():
    with pytest.raises(ValueError):
        Scope(start=None)
    with pytest.raises(ValueError):
        Scope(start=dt.date(2026, 1, 2), end=dt.date(2026, 1, 1))


def test_salted_literal_join_equals_the_broadcast_join(spark):
    """With no master small enough to broadcast, the enriched lines go through the salted join
    (the key account is a hot key) and still equal the rows of the broadcast joins."""
    star = load_star(spark, os.path.join(data_root(), "sf0.01"))
    expected = reports.enriched_lines(star)
    spark.conf.set("salescope.broadcastMaxRows", "0")
    try:
        salted = reports.enriched_lines(star)
        assert salted.exceptAll(expected).isEmpty() and expected.exceptAll(salted).isEmpty()
    finally:
        spark.conf.unset("salescope.broadcastMaxRows")


def test_daily_grain_size_equals_daily_report_rows(star001):
    assert reports.daily_grain_size(star001).first().total_filas == reports.brand_pack_daily(star001).count()
