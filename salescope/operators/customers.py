"""Customer master snapshots: current rows, one row per month, and territory validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.columns import tuple_differs
from salescope.operators.enrich import current_customer_rows, dedup_customer_snapshots

SNAPSHOT_COLUMNS = ("direccion", "gerencia", "centro", "unidad_negocio_revenue_volumen_meta")
TERRITORY = ("direccion", "gerencia", "centro")


def customer_current_snapshot(customers: DataFrame) -> DataFrame:
    """One current row per customer (latest month, deterministic tie-break)."""
    return current_customer_rows(customers, ["mes", *SNAPSHOT_COLUMNS]).select(
        "cliente_id", "mes", "direccion", "gerencia", "centro", "unidad_negocio_revenue_volumen_meta"
    )


def customer_snapshot_dedup(customers: DataFrame) -> DataFrame:
    """One row per (mes, cliente_id), collapsing exact repeats and conflicting rows."""
    return dedup_customer_snapshots(customers, SNAPSHOT_COLUMNS).select(
        "mes", "cliente_id", "direccion", "gerencia", "centro", "unidad_negocio_revenue_volumen_meta"
    )


def customer_history_intervals(customers: DataFrame) -> DataFrame:
    """Territory validity intervals: maximal runs of calendar-consecutive snapshot months of a
    customer with the same (direccion, gerencia, centro), NULL equal to NULL.

    A gaps-and-islands pass over each customer's months: a run starts where the previous month
    is missing or the territory changes, and a running count of starts numbers the runs. The
    window holds one customer's months, which the snapshot calendar bounds.
    """
    monthly = customer_snapshot_dedup(customers)
    month_index = F.substring("mes", 1, 4).cast("int") * 12 + F.substring("mes", 5, 2).cast("int")
    by_customer = Window.partitionBy("cliente_id").orderBy("mes")
    marked = monthly.select("cliente_id", "mes", *TERRITORY, month_index.alias("_idx"))
    prev = [F.lag(c).over(by_customer) for c in TERRITORY]
    starts = (
        F.lag("_idx").over(by_customer).isNull()
        | (F.lag("_idx").over(by_customer) != F.col("_idx") - 1)
        | tuple_differs(list(TERRITORY), prev)
    )
    flagged = marked.withColumn("_start", starts.cast("int"))
    numbered = flagged.withColumn("_run", F.sum("_start").over(by_customer.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("cliente_id", "_run").agg(
        F.min("mes").alias("desde_mes"),
        F.max("mes").alias("hasta_mes"),
        F.first("direccion").alias("direccion"),
        F.first("gerencia").alias("gerencia"),
        F.first("centro").alias("centro"),
        F.count(F.lit(1)).cast("int").alias("meses"),
    ).drop("_run")
