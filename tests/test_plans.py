"""The physical plans keep the work where Spark does it best: filters and column pruning in
the scan, no Python evaluation, no cartesian product, and month folders pruned."""

import contextlib
import io
import os

import pytest

from salescope import jobs
from salescope.operators.filters import scan_months
from salescope.plans import reports
from salescope.sources import month_store
from salescope.sources.tables import load_star
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def star(spark):
    return load_star(spark, os.path.join(data_root(), "sf0.01"))


def test_report_filters_reach_the_scan(star):
    plan = plan_text(reports.brand_pack_monthly(star))
    assert "PushedFilters" in plan
    assert "EqualTo(direccion,PE Dir Centro Orient)" in plan
    assert "In(estratificacion" in plan
    assert "EqualTo(indicadores_comerciales,1)" in plan


def test_report_reads_only_the_columns_it_uses(star):
    plan = plan_text(reports.brand_pack_monthly(star))
    fact_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "fecha_venta" in line]
    assert fact_schema, plan
    for unused in ("porte", "ptr", "vic", "fecha_carga", "clase_venta"):
        assert f"{unused}:" not in fact_schema[0]


@pytest.mark.parametrize(
    "name",
    ["brand_pack_monthly", "daily_grain_size", "sales_by_customer_segment", "territory_disagreement_audit",
     "table_profile", "join_coverage_audit", "sku_upload_diff", "movement_policy_totals"],
)
def test_no_python_evaluation_or_cartesian_product(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_month_layout_prunes_folders(spark, tmp_path):
    sales = load_star(spark, os.path.join(data_root(), "sf0.001")).sales
    path = str(tmp_path / "fact")
    month_store.write_months(sales, path)
    back = month_store.read_months(spark, path)
    assert dict(back.dtypes)["mes"] == "string"
    plan = plan_text(scan_months(back, "202501", "202503"))
    partition_filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert partition_filters and "202501" in partition_filters[0]
