"""The fact stored by month: round trips, sale periods, month replacement and totals kept up to date."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salescope.operators.stored_totals import refresh_totals
from salescope.plans import reports
from salescope.plans.scope import Scope
from salescope.sources import layout, month_store
from salescope.sources.tables import SALES, SALES_EXTRACT, load_star, read_named, with_stored_sales
from tests.conftest import data_root


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def opened(df) -> set[str]:
    """The month folders that hold the files a query reads."""
    files = df.select(F.input_file_name().alias("file")).distinct().collect()
    return {part.removeprefix("mes=") for r in files for part in r.file.split("/") if part.startswith("mes=")}


# Months that are no month, or that a folder name could be confused with.
ODD_MONTHS = [None, "", " ", "202501", "202501 ", "0202501", "~", "~~202501", "__HIVE_DEFAULT_PARTITION__", "2025-01", "a/b=c%20", "Año"]


@pytest.fixture
def lines(spark):
    rows = [(i, month, dt.date(2025, 1 + i % 3, 5), i * 0.5) for i, month in enumerate(ODD_MONTHS * 3)]
    return spark.createDataFrame(rows + rows[:4], "id int, mes string, fecha_venta date, gsi double")


def test_every_month_value_survives(spark, lines, tmp_path):
    month_store.write_months(lines, str(tmp_path / "t"))
    back = month_store.read_months(spark, str(tmp_path / "t"))
    assert back.schema == lines.schema and same_rows(back, lines)
    for month in ODD_MONTHS:
        one = back.where(F.col("mes").eqNullSafe(month))
        assert same_rows(one, lines.where(F.col("mes").eqNullSafe(month))) and len(opened(one)) == 1


def test_period_finds_lines_filed_elsewhere_and_opens_no_other_folder(spark, tmp_path):
    rows = [
        (1, "202501", "2025-01-10"), (2, "202502", "2025-01-31"), (3, "202502", "2025-02-01"), (4, "202502", "2025-02-20"),
        (5, "", "2025-02-10"), (6, "202503", "2025-03-01"), (7, "202502", "2025-04-01"), (8, "202504", None), (9, None, "2025-02-10"),
    ]
    lines = spark.createDataFrame(rows, "id int, mes string, day string").select("id", "mes", F.col("day").cast("date").alias("fecha_venta"))
    month_store.write_months(lines, str(tmp_path / "t"))

    def period(start, end):
        found = month_store.read_period(spark, str(tmp_path / "t"), dt.date.fromisoformat(start), dt.date.fromisoformat(end))
        return sorted(r.id for r in found.collect()), found

    assert period("2025-01-31", "2025-02-10")[0] == [2, 3, 5, 9]
    ids, found = period("2025-01-01", "2025-01-31")
    assert ids == [1, 2] and len(found.inputFiles()) >= 2 and opened(found) == {"202501", "202502"}
    # February's folder spans the eleventh to the nineteenth, but holds no line of them.
    assert period("2025-02-11", "2025-02-19")[0] == []
    assert period("2031-01-01", "2031-12-31")[0] == []


def test_stopped_load_leaves_the_old_months_readable(spark, lines, tmp_path):
    path = str(tmp_path / "t")
    month_store.write_months(lines, path)
    explode = F.raise_error(F.lit("stopped")).cast("double")
    broken = lines.withColumn("gsi", F.when(F.col("id") == 30, explode).otherwise(1.0))
    with pytest.raises(Exception, match="stopped"):
        month_store.write_months(broken, path)
    assert same_rows(month_store.read_months(spark, path), lines)
    # All rows are written, but the load stops before it is entered.
    os.rename(f"{path}/months", f"{path}/kept")
    month_store.write_months(lines.withColumn("gsi", F.lit(2.0)), path)
    os.rename(f"{path}/months", f"{path}/lost")
    os.rename(f"{path}/kept", f"{path}/months")
    assert same_rows(month_store.read_months(spark, path), lines)


def test_re_extract_replaces_its_months_and_touches_no_other_file(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.01")
    sales, extract = (read_named(spark, tables, t) for t in (SALES, SALES_EXTRACT))
    path = str(tmp_path / "fact")
    month_store.write_months(sales, path)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "fact" / "lines").rglob("*.parquet")}
    valid = layout.valid_extract(extract).select(sales.columns)
    months = [r.mes for r in valid.select("mes").distinct().collect()]
    expected = sales.where(~month_store.is_month(F.col("mes"), months)).unionByName(valid)
    for _ in range(2):
        layout.replace_months(extract, path, sales.columns)
        assert same_rows(month_store.read_months(spark, path), expected)
    assert {p: p.stat().st_mtime_ns for p in before} == before


def test_only_changed_months_are_summed_again(spark, tmp_path):
    lines = spark.createDataFrame(
        [("202501", 1, 5), ("202501", 1, 5), ("202502", 1, 7), ("202502", 2, 1), (None, 3, 1)], "mes string, cliente_id int, hl int"
    )
    fact, totals = str(tmp_path / "fact"), str(tmp_path / "totals")
    asked = []

    def total(df):
        asked.append({r.mes for r in df.select("mes").distinct().collect()})
        return df.where("cliente_id < 3").groupBy("mes", "cliente_id").agg(F.sum("hl").alias("hl"))

    def now():
        return sorted((r.mes or "", r.cliente_id, r.hl) for r in month_store.read_months(spark, totals).collect())

    month_store.write_months(lines, fact)
    assert set(refresh_totals(spark, fact, totals, total)) == {None, "202501", "202502"}
    assert now() == [("202501", 1, 10), ("202502", 1, 7), ("202502", 2, 1)]

    # The same lines in another order, one copy fewer, and a month whose lines all leave the totals.
    month_store.write_months(lines.where("mes = '202502'").orderBy(F.desc("cliente_id")), fact)
    assert refresh_totals(spark, fact, totals, total) == []
    month_store.write_months(lines.where("mes = '202501'").distinct(), fact)
    assert refresh_totals(spark, fact, totals, total) == ["202501"]
    month_store.write_months(lines.where("mes = '202502'").withColumn("cliente_id", F.lit(9)), fact)
    assert refresh_totals(spark, fact, totals, total) == ["202502"]
    assert now() == [("202501", 1, 5)]
    assert refresh_totals(spark, fact, totals, total) == []
    assert asked == [{None, "202501", "202502"}, {"202501"}, {"202502"}]


def test_reports_read_catalog_tables_and_the_stored_months_of_their_scope(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.001")
    star = load_star(spark, tables)
    scope = Scope(start=dt.date(2025, 3, 1), end=dt.date(2025, 4, 30))
    expected = reports.brand_pack_monthly(star, scope)
    month_store.write_months(star.sales, str(tmp_path / "fact"))
    stored = with_stored_sales(spark, star, str(tmp_path / "fact"), scope)
    assert expected.count() > 0 and same_rows(reports.brand_pack_monthly(stored, scope), expected)
    assert opened(stored.sales) <= {r.mes for r in star.sales.where("fecha_venta between '2025-03-01' and '2025-04-30'").select("mes").collect()}

    spark.sql("create database salescope_probe")
    for name in (SALES, "dm_cliente", "dm_material", "revenue_maestro_sku"):
        spark.catalog.createTable(f"salescope_probe.{name}", path=f"{tables}/{name}.parquet", source="parquet")
    assert same_rows(reports.brand_pack_monthly(load_star(spark, "salescope_probe", catalog=True), scope), expected)
