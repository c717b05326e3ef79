"""Row filters on the sales fact.

Every predicate reads only fact columns and is a plain comparison, so Catalyst pushes it into
the Parquet scan (``PushedFilters``) and below the master joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import document_class
from salescope.plans.scope import MOVEMENT_POLICIES, Scope


def filter_date_range(sales: DataFrame, start: dt.date, end: dt.date, column: str = "fecha_venta") -> DataFrame:
    """Keep sale dates from ``start`` to ``end``, both included.

    The upper bound is half-open on the next day, which is the same as ``between`` on a date
    column and keeps the whole last day on a timestamp column.
    """
    d = F.col(column)
    return sales.where((d >= F.lit(start)) & (d < F.lit(end + dt.timedelta(days=1))))


def scan_months(sales: DataFrame, first: str, last: str, key: str = "mes") -> DataFrame:
    """Keep the stored months ``first`` to ``last`` (``yyyymm`` strings compared as text).

    On a month-partitioned folder this is a partition filter: only those folders are listed and
    read. NULL months are excluded.
    """
    m = F.col(key)
    return sales.where((m >= F.lit(first)) & (m <= F.lit(last)))


def filter_territory(sales: DataFrame, direccion: str) -> DataFrame:
    """Keep one at-sale territory; the match is exact and NULL never matches."""
    return sales.where(F.col("direccion") == F.lit(direccion))


def filter_categories(sales: DataFrame, categories: Iterable[str]) -> DataFrame:
    """Keep the listed beverage categories; case and blanks must match, NULL never does."""
    return sales.where(F.col("estratificacion").isin(*categories))


def filter_commercial(sales: DataFrame, keep: str = "official") -> DataFrame:
    """Lines that count for official KPIs (flag = 1), the rest (NULL included), or all."""
    flag = F.col("indicadores_comerciales")
    if keep == "official":
        return sales.where(flag == 1)
    if keep == "excluded":
        return sales.where(~flag.eqNullSafe(1))
    if keep == "all":
        return sales
    raise ValueError("keep must be 'official', 'excluded' or 'all'")


def filter_movements(sales: DataFrame, policy: str = "all") -> DataFrame:
    """``"all"`` keeps every movement; ``"sales"`` only ``Venta``; ``"net"`` adds credit notes.

    Labels match exactly, so upper-case or unaccented variants fall outside ``sales``/``net``.
    """
    labels = MOVEMENT_POLICIES[policy]
    if labels is None:
        return sales
    return sales.where(F.col("agrupador").isin(*labels))


def filter_line_status(sales: DataFrame, statuses: Iterable[str]) -> DataFrame:
    """Keep lines whose ``estado_venta`` is one of ``statuses``; NULL is never kept."""
    return sales.where(F.col("estado_venta").isin(*statuses))


def classify_documents(sales: DataFrame) -> DataFrame:
    """Add ``document_class`` derived from the SAP document type ``clase_venta``."""
    return sales.withColumn("document_class", document_class("clase_venta"))


def scope_sales(sales: DataFrame, scope: Scope) -> DataFrame:
    """Apply every condition of a scope: period, territory, categories, KPI flag, movements."""
    sales = filter_date_range(sales, scope.start, scope.end)
    if scope.territory is not None:
        sales = filter_territory(sales, scope.territory)
    if scope.categories is not None:
        sales = filter_categories(sales, scope.categories)
    sales = filter_commercial(sales, scope.kpi)
    return filter_movements(sales, scope.movements)
