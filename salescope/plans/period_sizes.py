"""How many rows the brand/pack report has for any run of months, from one stored summary per month.

A product sold in several months of a run is one row of a report over the whole run, so monthly sizes
don't add up. A month's summary is therefore a sketch of its distinct report keys. Sketches merge, and
the sales lines are read once however many periods are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import month_key
from salescope.operators.measures import tuple_hash
from salescope.plans.reports import MONTHLY_KEYS, report_lines
from salescope.plans.scope import DEFAULT_SCOPE, Scope, Star

#: The report's keys when it is totalled over all months of a run.
PERIOD_KEYS = [k for k in MONTHLY_KEYS if k not in ("ano", "mes")]

#: The exact sizes, by joining and counting for every run.
EXACT_SIZES_SQL = """
WITH keys AS (
    SELECT DISTINCT strftime(v.fecha_venta, '%Y%m') AS mes, v.direccion, v.gerencia, c.centro, c.unidad_negocio_revenue_volumen_meta,
        v.unidad_negocio_revenue_1yp, v.agrupador, v.estratificacion, s.marca, s.marca_gpa, s.pack, v.material_id, m.nombre,
        s.agrupador_sku, s.agrupador_tipo_2_0, s.kpi_premium, s.ms_ss
    FROM dm_venta v
    LEFT JOIN dm_cliente c USING (cliente_id)
    LEFT JOIN dm_material m USING (material_id)
    LEFT JOIN revenue_maestro_sku s ON s.sku = v.material_id
    WHERE v.fecha_venta BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' AND v.direccion = 'PE Dir Centro Orient'
      AND v.estratificacion IN ('Cervezas', 'Licores', 'Ready To Drink', 'Gaseosas', 'Agua', 'Maltas') AND v.indicadores_comerciales = 1
),
months AS (SELECT strftime(m, '%Y%m') AS mes FROM generate_series(DATE '2025-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(m)),
found AS (
    SELECT desde_mes, hasta_mes, COUNT(*) AS total_filas
    FROM (SELECT DISTINCT a.mes AS desde_mes, b.mes AS hasta_mes, k.* EXCLUDE (mes) FROM months a JOIN months b ON a.mes <= b.mes JOIN keys k ON k.mes BETWEEN a.mes AND b.mes)
    GROUP BY ALL
)
SELECT a.mes AS desde_mes, b.mes AS hasta_mes, COALESCE(total_filas, 0) AS total_filas
FROM months a JOIN months b ON a.mes <= b.mes LEFT JOIN found ON desde_mes = a.mes AND hasta_mes = b.mes
"""


def monthly_summaries(star: Star, scope: Scope = DEFAULT_SCOPE, lg_k: int = 16) -> DataFrame:
    """(mes, claves): a sketch of the distinct report keys of each month of sale. Store it to size periods.

    With the default ``lg_k`` a size has a standard error of 0.4 %, and a sketch takes 64 kB at most.
    """
    lines = report_lines(star, scope)
    return lines.groupBy(F.concat("ano", F.col("mes")).alias("mes")).agg(F.hll_sketch_agg(tuple_hash(PERIOD_KEYS), lg_k).alias("claves"))


def size_periods(summaries: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """(desde_mes, hasta_mes, total_filas_aprox) of every run of consecutive months of the scope's period.

    ``summaries`` has one row per month. A run without lines has exactly 0 rows.
    """
    months = summaries.sparkSession.range(1).select(
        F.explode(F.sequence(F.trunc(F.lit(scope.start), "month"), F.lit(scope.end), F.expr("interval 1 month"))).alias("desde")
    )
    runs = months.select("desde", F.explode(F.sequence(F.col("desde"), F.lit(scope.end), F.expr("interval 1 month"))).alias("hasta"))
    parts = runs.select(
        month_key("desde").alias("desde_mes"), month_key("hasta").alias("hasta_mes"),
        F.explode(F.sequence("desde", "hasta", F.expr("interval 1 month"))).alias("parte"),
    )
    held = F.broadcast(summaries.select(F.col("mes").alias("_m"), "claves"))
    merged = parts.join(held, month_key("parte") == F.col("_m"), "left").groupBy("desde_mes", "hasta_mes").agg(F.hll_union_agg("claves").alias("claves"))
    return merged.select("desde_mes", "hasta_mes", F.coalesce(F.hll_sketch_estimate("claves").cast("double"), F.lit(0.0)).alias("total_filas_aprox"))
