"""Re-extracts of the sales fact: validation, reconciliation and loading into the stored months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import month_key, null_aware_tuple, q
from salescope.operators.enrich import broadcast_if_bounded
from salescope.operators.measures import sum_type
from salescope.sources.month_store import MONTH, write_months

LOAD_ID = "id_carga"

REJECT_RULES = (
    ("missing_key", lambda: F.col("numero_documento_venta").isNull() | F.col("posicion_venta").isNull()),
    ("missing_fecha_venta", lambda: F.col("fecha_venta").isNull()),
    ("missing_mes", lambda: F.col(MONTH).isNull()),
    ("bad_mes_format", lambda: ~F.col(MONTH).rlike(r"^[0-9]{6}\z")),
    ("mes_not_sale_month", lambda: F.col(MONTH) != month_key("fecha_venta")),
)


def reject_reason() -> "F.Column":
    """The first validation rule an extract row breaks, or NULL for a valid row."""
    expr = None
    for name, rule in REJECT_RULES:
        expr = F.when(rule(), name) if expr is None else expr.when(rule(), name)
    return expr


def extract_rejects(extract: DataFrame) -> DataFrame:
    """Extract rows that fail validation, as delivered, with the first rule they break."""
    checked = extract.withColumn("reason", reject_reason())
    return checked.where(F.col("reason").isNotNull())


def valid_extract(extract: DataFrame) -> DataFrame:
    """Extract rows that pass every validation rule, with the load id dropped."""
    return extract.where(reject_reason().isNull()).drop(LOAD_ID)


def replace_months(extract: DataFrame, path: str, columns: list[str]) -> None:
    """Load a re-extract into the fact stored by month at ``path``.

    Valid rows replace exactly the months they carry, all at once; the folders of other months are not
    touched. Invalid rows are left out (see :func:`extract_rejects`). Running it twice with the same
    extract gives the same table.
    """
    write_months(valid_extract(extract).select(*[q(c) for c in columns]), path)


def extract_reconciliation(sales: DataFrame, extract: DataFrame) -> DataFrame:
    """For each month a re-extract would replace: lines, gross sales and net revenue now in the
    fact beside those the extract brings (repeats included)."""
    gsi_type = sum_type(sales.schema["gsi"].dataType)
    nr_type = sum_type(sales.schema["nr"].dataType)
    new = valid_extract(extract).groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("lineas_nuevas"),
        F.sum("gsi").cast(gsi_type).alias("GSI_nuevo"),
        F.sum("nr").cast(nr_type).alias("NR_nuevo"),
    )
    months = broadcast_if_bounded(new.select(F.col(MONTH).alias("_m")), max_rows=100_000)
    current = (
        sales.join(months, sales[MONTH] == months["_m"], "left_semi")
        .groupBy(MONTH)
        .agg(
            F.count(F.lit(1)).alias("lineas_actual"),
            F.sum("gsi").cast(gsi_type).alias("GSI_actual"),
            F.sum("nr").cast(nr_type).alias("NR_actual"),
        )
        .withColumnRenamed(MONTH, "_m2")
    )
    joined = new.join(current, new[MONTH] == current["_m2"], "left")
    return joined.select(
        MONTH,
        F.coalesce(F.col("lineas_actual"), F.lit(0)).alias("lineas_actual"),
        "lineas_nuevas",
        "GSI_actual",
        "GSI_nuevo",
        "NR_actual",
        "NR_nuevo",
    )


def extract_line_changes(sales: DataFrame, extract: DataFrame) -> DataFrame:
    """What loading a re-extract would change, one row per document line that differs.

    For the months that valid extract rows carry, ``cambio`` is ``nueva`` or ``eliminada`` for lines on
    one side only, ``cambiada`` if their different whole rows differ, and ``copias`` if only the number of
    copies does. Counts and sums show both sides. Rows are compared by a 128-bit hash and counted once per
    distinct row first, so a line with many copies is no burden.
    """
    key = [MONTH, "numero_documento_venta", "posicion_venta"]
    sums = {"GSI": "gsi", "NR": "nr"}
    valid = valid_extract(extract).select(*[q(c) for c in sales.columns])
    months = F.broadcast(valid.select(MONTH).distinct())
    row = null_aware_tuple(sales.columns)

    def side(lines: DataFrame, after: bool) -> DataFrame:
        return lines.select(*key, "gsi", "nr", F.xxhash64(row).alias("_h1"), F.xxhash64(F.lit(1), row).alias("_h2"), F.lit(after).alias("_after"))

    both = side(sales.join(months, MONTH, "left_semi"), False).unionAll(side(valid, True))
    parts = {"antes": ~F.col("_after"), "despues": F.col("_after")}
    distinct = both.groupBy(*key, "_h1", "_h2").agg(
        *[F.count_if(when).alias(f"_n_{name}") for name, when in parts.items()],
        *[F.sum(F.when(when, F.col(c))).alias(f"_{out}_{name}") for out, c in sums.items() for name, when in parts.items()],
    )
    lines = distinct.groupBy(*key).agg(
        F.bool_or((F.col("_n_antes") == 0) | (F.col("_n_despues") == 0)).alias("_rows_differ"),
        F.bool_or(F.col("_n_antes") != F.col("_n_despues")).alias("_differs"),
        *[F.sum(f"_n_{name}").alias(f"lineas_{name}") for name in parts],
        *[F.sum(f"_{out}_{name}").cast(sum_type(sales.schema[c].dataType)).alias(f"{out}_{name}") for out, c in sums.items() for name in parts],
    )
    change = (
        F.when(F.col("lineas_antes") == 0, "nueva").when(F.col("lineas_despues") == 0, "eliminada")
        .when(F.col("_rows_differ"), "cambiada").otherwise("copias")
    )
    return lines.where("_differs").select(
        *key, change.alias("cambio"), "lineas_antes", "lineas_despues", "GSI_antes", "GSI_despues", "NR_antes", "NR_despues"
    )
