"""Customer x material x month totals from a stream of daily loads, with a monthly close.

A sale month closes ``lateness_days`` days after it ends: a line loaded at or after
00:00 UTC of the first day of the next month plus that many days is late. Late lines appear in
no total and are written, unchanged, to a side table. Because lateness is decided per line from
its own sale and load times, the totals do not depend on how the loads are cut into batches, on
their order, or on restarts.

Each micro-batch is split into on-time and late lines. On-time lines are pre-aggregated to the
customer x material x month grain and written under the batch's id; late lines are written
under the same id. Both writes overwrite their batch folder, so a batch replayed after a failure
replaces its own output instead of adding to it. The totals are the sum of all batch partials,
which is one small aggregation because every partial is already at the output grain. Once the
loads pass a month's close, no later line can change that month.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from salescope.functions.columns import CORE_MEASURES, MICROS_PER_DAY, q
from salescope.operators.filters import filter_commercial, filter_date_range
from salescope.operators.measures import sum_type

KEYS = ("cliente_id", "material_id", "mes")
PARTIALS = "partials"
LATE = "late"
PROGRESS = "progress"

#: Partial sums that one task adds up. It holds them all in memory, so their number must not grow with the loads.
PARTIALS_PER_TASK = 500_000


def close_micros(lateness_days: int) -> Column:
    """The close of a line's sale month as UTC microseconds since the epoch."""
    next_month = F.add_months(F.trunc("fecha_venta", "month"), 1)
    return (F.unix_date(next_month).cast("long") + F.lit(lateness_days)) * F.lit(MICROS_PER_DAY)


def is_late(lateness_days: int) -> Column:
    """True when the line was loaded at or after its sale month's close."""
    return F.unix_micros(F.col("fecha_carga")) >= close_micros(lateness_days)


def _scope(df: DataFrame, start: dt.date, end: dt.date, kpi: str) -> DataFrame:
    return filter_commercial(filter_date_range(df, start, end), kpi)


def start_monthly_close(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    out: str,
    checkpoint: str,
    start: dt.date,
    end: dt.date,
    kpi: str = "official",
    lateness_days: int = 7,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the monthly-close stream over the load files arriving in ``landing``.

    Every late line goes to ``out/late``, unchanged. On-time lines within the period
    ``start``..``end`` and the KPI condition are summed to partial totals under ``out/partials``.
    """
    measures = list(CORE_MEASURES.values())

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds three writes; keep it so its files are read once. A lost block is
        # recomputed from the same files, so the outputs do not change.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            batch.where(is_late(lateness_days)).write.mode("overwrite").parquet(f"{out}/{LATE}/batch_id={batch_id}")
            on_time = _scope(batch.where(~is_late(lateness_days)), start, end, kpi)
            partial = on_time.groupBy(*KEYS).agg(*[F.sum(q(m)).alias(m) for m in measures])
            partial.write.mode("overwrite").parquet(f"{out}/{PARTIALS}/batch_id={batch_id}")
            seen = batch.agg(F.max("fecha_carga").alias("ultima_carga"))
            seen.write.mode("overwrite").parquet(f"{out}/{PROGRESS}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_close_totals(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """Final customer x material x month sums of on-time lines, from every batch's partials.

    ``schema`` is the source schema, used to restore each sum's plain-sum type.
    """
    fields = {f.name: f.dataType for f in schema.fields}
    partial_schema = StructType(
        [schema[k] for k in KEYS] + [StructField(m, sum_type(fields[m]), True) for m in CORE_MEASURES.values()]
    )
    partials = spark.read.schema(partial_schema).parquet(f"{out}/{PARTIALS}")
    # Most keys occur once per batch, so summing them before the shuffle would only take memory.
    tasks = max(spark.sparkContext.defaultParallelism, -(-partials.count() // PARTIALS_PER_TASK))
    return partials.repartition(tasks, *KEYS).groupBy("cliente_id", "mes", "material_id").agg(
        *[F.sum(src).cast(sum_type(fields[src])).alias(name) for name, src in CORE_MEASURES.items()]
    )


def closed_months(spark: SparkSession, out: str, lateness_days: int = 7) -> DataFrame:
    """Sale months (``yyyymm`` of ``fecha_venta``) whose close the loads have passed.

    A month is closed once a load at or after its close has been seen: any later line of that
    month is late, so its totals can no longer change.
    """
    latest = spark.read.schema("ultima_carga timestamp").parquet(f"{out}/{PROGRESS}").agg(F.max("ultima_carga"))
    months = spark.read.schema("mes string").parquet(f"{out}/{PARTIALS}").select("mes").distinct()
    first_day = F.to_date(F.concat(F.col("mes"), F.lit("01")), "yyyyMMdd")
    close = (F.unix_date(F.add_months(first_day, 1)).cast("long") + F.lit(lateness_days)) * F.lit(MICROS_PER_DAY)
    return months.where(F.unix_micros(latest.scalar()) >= close)


def final_totals(spark: SparkSession, out: str, schema: StructType, lateness_days: int = 7) -> DataFrame:
    """The totals of closed months only: the figures that no later load can change.

    The month key of the totals is the stored ``mes``; a line filed under another month than its
    sale month is final once that stored month is closed.
    """
    closed = closed_months(spark, out, lateness_days)
    totals = monthly_close_totals(spark, out, schema)
    return totals.join(closed, "mes", "left_semi").select(*totals.columns)


def late_lines(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The late lines set aside, as they arrived."""
    return spark.read.schema(schema).parquet(f"{out}/{LATE}").select(*[q(f.name) for f in schema.fields])
