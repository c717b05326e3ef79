"""Hand-made rows for cases that the sample tables do not hold."""

import datetime as dt

from pyspark.sql import functions as F

from salescope.operators.audits import profile_table, profile_table_approx
from salescope.sources import layout, sinks, sku_upload
from salescope.streaming.monthly_close import late_lines, start_monthly_close


def test_profiles_of_an_empty_table_list_every_column(spark):
    empty = spark.createDataFrame([], "a int, b string")
    for profile in (profile_table, profile_table_approx):
        assert sorted(map(tuple, profile(empty).collect())) == [("a", 0, 0, 0), ("b", 0, 0, 0)]


def test_a_final_newline_is_not_a_digit(spark):
    row = spark.createDataFrame([("123\n", "202501\n")], "sku string, mes string")
    assert not row.select(F.col("sku").rlike(sku_upload.SKU_PATTERN)).first()[0]
    bad = dict(layout.REJECT_RULES)["bad_mes_format"]
    assert row.select(bad()).first()[0]


def test_upsert_leaves_only_the_new_rows_of_a_key(spark, tmp_path):
    schema = "cliente_id long, desde_mes string, hasta_mes string"
    path = str(tmp_path / "history")
    old = [(1, "202501", "202501"), (1, "202503", "202503"), (2, "202501", "202503")]
    sinks.upsert_by_key(spark, spark.createDataFrame(old, schema), path, ["cliente_id"], exists=False)
    sinks.upsert_by_key(spark, spark.createDataFrame([(1, "202501", "202503")], schema), path, ["cliente_id"])
    found = sinks.read_upserted(spark, path, spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, found.collect())) == [(1, "202501", "202503"), (2, "202501", "202503")]


def test_late_lines_outside_the_scope_are_kept(spark, tmp_path, sf0001):
    sales = spark.read.parquet(f"{sf0001}/dm_venta.parquet").limit(1)
    late = sales.withColumns({"fecha_venta": F.lit(dt.date(2020, 1, 5)), "indicadores_comerciales": F.lit(None).cast("int")})
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    late.write.parquet(landing)
    period = {"start": dt.date(2025, 1, 1), "end": dt.date(2026, 12, 31)}
    start_monthly_close(spark, landing, sales.schema, out, str(tmp_path / "checkpoint"), **period).awaitTermination()
    assert late_lines(spark, out, sales.schema).collect() == late.collect()
