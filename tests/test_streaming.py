"""Streaming jobs: exactly-once ingest across restarts and replays, and a monthly close whose
totals do not depend on how the loads are batched."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.functions.columns import CORE_MEASURES
from salescope.plans.sql import reference_sql
from salescope.sources.tables import SALES, read_named
from salescope.streaming import monthly_close
from salescope.streaming.ingest import read_ingested, start_fact_ingest
from salescope.streaming.monthly_close import (
    closed_months,
    final_totals,
    late_lines,
    monthly_close_totals,
    start_monthly_close,
)
from tests.compare import assert_same
from tests.conftest import data_root

PERIOD = dict(start=dt.date(2025, 1, 1), end=dt.date(2026, 12, 31))


def _land(sales, landing, first: bool, files: int = 4):
    cut = F.col("fecha_carga") < F.lit(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    part = sales.where(cut if first else ~cut)
    part.repartitionByRange(files, "fecha_carga").write.mode("append").parquet(landing)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _forget_last_commit(checkpoint):
    """Make the stream redo its last batch on restart, as after a crash before the commit."""
    folder = os.path.join(checkpoint, "commits")
    last = max((p for p in os.listdir(folder) if p.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(folder, name)):
            os.remove(os.path.join(folder, name))


def test_ingest_is_exactly_once_across_restart_and_replay(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.01")
    sales = read_named(spark, tables, SALES)
    landing, target, ck = str(tmp_path / "landing"), str(tmp_path / "fact"), str(tmp_path / "ck")
    _land(sales, landing, True)
    _run(start_fact_ingest(spark, landing, sales.schema, target, ck, files_per_batch=1))
    _land(sales, landing, False)
    _forget_last_commit(ck)
    _run(start_fact_ingest(spark, landing, sales.schema, target, ck, files_per_batch=3))
    back = read_ingested(spark, target, sales.schema)
    assert dict(back.dtypes)["mes"] == "string"
    assert_same(back, tables, reference_sql("fact_stream_ingest"))


def test_monthly_close_matches_sql_whatever_the_batching(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.01")
    sales = read_named(spark, tables, SALES)
    results = []
    for files_per_batch in (1, 100):
        root = tmp_path / f"run{files_per_batch}"
        landing, out, ck = str(root / "landing"), str(root / "out"), str(root / "ck")
        _land(sales, landing, True)
        _run(start_monthly_close(spark, landing, sales.schema, out, ck, files_per_batch=files_per_batch, **PERIOD))
        _land(sales, landing, False)
        _forget_last_commit(ck)
        _run(start_monthly_close(spark, landing, sales.schema, out, ck, files_per_batch=files_per_batch, **PERIOD))
        totals = monthly_close_totals(spark, out, sales.schema)
        assert_same(totals, tables, reference_sql("customer_material_month_streaming"))
        results.append(late_lines(spark, out, sales.schema).count())
    assert results[0] == results[1] > 0


def test_more_partial_sums_are_added_up_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(monthly_close, "PARTIALS_PER_TASK", 100, raising=False)
    measures = list(CORE_MEASURES.values())
    schema = StructType.fromDDL(", ".join(["cliente_id long", "material_id long", "mes string", *(f"{m} decimal(18,6)" for m in measures)]))
    for batch in (0, 1):
        partials = spark.range(4_000).selectExpr("id cliente_id", "1L material_id", "'202503' mes", *(f"cast(1 as decimal(28,6)) {m}" for m in measures))
        partials.write.parquet(str(tmp_path / f"partials/batch_id={batch}"))
    totals = monthly_close_totals(spark, str(tmp_path), schema)
    by_task = totals.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.min("HL").alias("least"), F.max("HL").alias("most")).collect()
    assert sum(r.n for r in by_task) == 4_000
    assert max(r.n for r in by_task) < 200
    assert {r.least for r in by_task} == {r.most for r in by_task} == {2}


def test_closed_months_only_after_their_close(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.01")
    sales = read_named(spark, tables, SALES)
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(sales, landing, True)
    _run(start_monthly_close(spark, landing, sales.schema, out, ck, files_per_batch=2, **PERIOD))
    # Only loads before 2026 have arrived, so no month from December 2025 on (which closes on
    # 8 January 2026) can be closed yet.
    first = {r.mes for r in closed_months(spark, out).collect()}
    assert first and all(m < "202512" for m in first)
    early = {(r.cliente_id, r.material_id, r.mes): r.GSI for r in final_totals(spark, out, sales.schema).collect()}
    _land(sales, landing, False)
    _run(start_monthly_close(spark, landing, sales.schema, out, ck, files_per_batch=2, **PERIOD))
    late = {(r.cliente_id, r.material_id, r.mes): r.GSI for r in final_totals(spark, out, sales.schema).collect()}
    # Totals of a month final after the first drop are unchanged by later loads.
    assert all(late[k] == v for k, v in early.items())
    assert {r.mes for r in closed_months(spark, out).collect()} >= first
