"""Writers and loads: upserts and the SKU upload."""

import os

from pyspark.sql import functions as F

from salescope.operators.customers import customer_history_intervals
from salescope.sources import sinks, sku_upload
from salescope.sources.tables import read_named
from tests.conftest import data_root


def _multiset_equal(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_builds_the_same_history_incrementally(spark, tmp_path):
    customers = read_named(spark, os.path.join(data_root(), "sf0.01"), "dm_cliente")
    last = customers.agg(F.max("mes")).first()[0]
    path = str(tmp_path / "history")
    earlier = customer_history_intervals(customers.where(F.col("mes") < last))
    full = customer_history_intervals(customers)
    sinks.upsert_by_key(spark, earlier, path, ["cliente_id", "desde_mes"], buckets=8, exists=False)
    sinks.upsert_by_key(spark, full, path, ["cliente_id", "desde_mes"], buckets=8)
    back = sinks.read_upserted(spark, path, full.schema)
    assert _multiset_equal(back, full)


def test_sku_upload_csv_keeps_headers_and_blanks(spark, tmp_path):
    # Made-up upload file: odd header names, a padded key, a bad key and a blank one.
    csv = tmp_path / "upload.csv"
    csv.write_text(
        "numero_fila,sku,Agrupador (Tipo 2.0),marca\n"
        "2, 0012345 ,Lata ,Brand\n"
        "3,12-34,Lata,Brand\n"
        "4,   ,Lata,Brand\n",
        encoding="utf-8",
    )
    raw = sku_upload.read_sku_upload(spark, str(csv)).withColumn("numero_fila", F.col("numero_fila").cast("int"))
    assert raw.columns == ["numero_fila", "sku", "Agrupador (Tipo 2.0)", "marca"]
    loaded = sku_upload.load_sku_upload(raw).collect()
    assert [(r.numero_fila, r.sku, r["Agrupador (Tipo 2.0)"]) for r in loaded] == [(2, 12345, "Lata ")]
    rejects = {r.numero_fila: r.reason for r in sku_upload.sku_upload_rejects(raw).collect()}
    assert rejects == {3: "non_numeric_sku", 4: "blank_sku"}


def test_a_large_month_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    lines = spark.range(0, 600_000, 1, 8).selectExpr("id", "sha2(string(id), 256) text", "'202501' mes")
    sinks.write_partitioned(lines, str(tmp_path / "lines"), "mes")
    assert len(list((tmp_path / "lines" / "mes=202501").glob("*.parquet"))) > 1
    assert sinks.read_table(spark, str(tmp_path / "lines"), lines.schema).distinct().count() == 600_000
    assert spark.conf.get(size) == before
