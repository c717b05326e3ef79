"""A hand-built star whose report figures are worked out by hand.

The rows are made up for the tests. Customers 1 and 2 share the current gerencia G1 and the same
centre; material 1 is in both product masters; customer 9 and material 9 are in no master.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from salescope.plans.scope import Scope, Star

DEC = DecimalType(18, 6)
SALES_SCHEMA = StructType(
    [
        StructField("numero_documento_venta", LongType()),
        StructField("posicion_venta", IntegerType()),
        StructField("cliente_id", LongType()),
        StructField("material_id", LongType()),
        StructField("fecha_venta", DateType()),
        StructField("mes", StringType()),
        StructField("semana", IntegerType()),
        StructField("direccion", StringType()),
        StructField("gerencia", StringType()),
        StructField("unidad_negocio_revenue_1yp", StringType()),
        StructField("agrupador", StringType()),
        StructField("estratificacion", StringType()),
        StructField("indicadores_comerciales", IntegerType()),
        *[StructField(m, DEC) for m in ("hl", "caja_fisica", "caja_equivalente", "gsi", "excise", "descuento", "nr")],
    ]
)

SCOPE = Scope(territory="D1")


def dec(v):
    return None if v is None else Decimal(v)


def _line(n, cliente, material, gerencia, day, agrupador, cf, gsi, dscto, direccion="D1", cat="Cervezas", flag=1):
    d = dt.date.fromisoformat(day)
    return (
        1000 + n, 10, cliente, material, d, d.strftime("%Y%m"), int(d.strftime("%V")), direccion, gerencia, "UN1",
        agrupador, cat, flag, dec(0), dec(cf), dec(0), dec(gsi), dec(0), dec(dscto), dec(0),
    )


LINES = [
    _line(1, 1, 1, "G1", "2025-01-01", "Venta", 10, 100, -10),
    _line(2, 1, 1, "G1", "2025-01-15", "Venta", 30, 600, -30),
    _line(3, 2, 1, "G2", "2025-01-15", "Venta", 5, 50, 0),
    _line(4, 1, 1, "G1", "2025-01-20", "Nota De Crédito", 0, -20, 0),
    _line(5, 1, 1, "G1", "2026-01-15", "Venta", 4, 80, -8),
    _line(6, 9, 9, "G1", "2026-12-31", "Venta", 2, 40, None),
    _line(7, 1, 1, "G1", "2024-12-31", "Venta", 1, 1, 0),
    _line(8, 1, 1, "G1", "2025-01-01", "Venta", 1, 1, 0, flag=0),
    _line(9, 1, 1, "G1", "2025-01-01", "Venta", 1, 1, 0, cat=None),
    _line(10, 1, 1, "G1", "2025-01-01", "Venta", 1, 1, 0, direccion="D2"),
]
# Lines 1 and 3 share a day, so they share the stored week, as in the fact.


def build_star(spark: SparkSession, repeat_customer_one: bool = False) -> Star:
    sales = spark.createDataFrame(LINES, SALES_SCHEMA)
    customer_rows = [(1, "202612", "D1", "G1", "C1", "META"), (2, "202612", "D1", "G1", "C1", "META")]
    if repeat_customer_one:
        customer_rows.append(customer_rows[0])
    customers = spark.createDataFrame(
        customer_rows, "cliente_id bigint, mes string, direccion string, gerencia string, centro string, unidad_negocio_revenue_volumen_meta string"
    )
    materials = spark.createDataFrame([(1, "SKU ONE")], "material_id bigint, nombre string")
    skus = spark.createDataFrame(
        [(1, "Brand", "GPA", "Can", "SKU ONE", "Lata", "Core", "SS")],
        "sku bigint, marca string, marca_gpa string, pack string, agrupador_sku string, agrupador_tipo_2_0 string, kpi_premium string, ms_ss string",
    )
    return Star(sales=sales, customers=customers, materials=materials, skus=skus)
