"""Reading the star schema's tables.

Tables are addressed by catalog name or by path. A folder of Parquet tables, one
``<name>.parquet`` per table, is the layout :func:`load_star` and the jobs read.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salescope.plans.scope import Scope, Star
from salescope.sources.month_store import read_period

SALES = "dm_venta"
CUSTOMERS = "dm_cliente"
MATERIALS = "dm_material"
SKUS = "revenue_maestro_sku"
SKU_UPLOAD = "sku_carga"
SALES_EXTRACT = "venta_extracto"


def scan_table(
    spark: SparkSession,
    source: str,
    format: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table by catalog name (``format=None``) or a path in the given format.

    Pass ``schema`` for month-partitioned folders so that ``mes=202501`` stays a string instead
    of being inferred as an integer.
    """
    if format is None:
        return spark.table(source)
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(source)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return scan_table(spark, table_path(base, name), format="parquet")


def load_star(spark: SparkSession, base: str, catalog: bool = False) -> Star:
    """The sales fact and its three masters, from a folder of Parquet tables or, with ``catalog``,
    from the schema ``base`` of the session's catalog."""
    names = {"sales": SALES, "customers": CUSTOMERS, "materials": MATERIALS, "skus": SKUS}
    if catalog:
        return Star(**{role: scan_table(spark, f"{base}.{name}") for role, name in names.items()})
    return Star(**{role: read_named(spark, base, name) for role, name in names.items()})


def with_stored_sales(spark: SparkSession, star: Star, sales_path: str, scope: Scope) -> Star:
    """The star with the sales lines of ``scope``'s period from the fact stored by month at ``sales_path``.

    Every report over that scope then opens only the months with lines of its period.
    """
    return replace(star, sales=read_period(spark, sales_path, scope.start, scope.end))
