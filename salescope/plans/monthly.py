"""Fact-only reports: monthly, weekly and per-class totals over the scoped sales lines.

None of them joins a master except where a customer's current row is needed; those first sum
the lines per customer so that a key account holding a large share of the fact reaches the join
as a handful of partial rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import calendar_parts, differs, per_case, q
from salescope.operators import enrich
from salescope.operators.enrich import TERRITORY_BASES, current_customer_rows
from salescope.operators.filters import (
    classify_documents,
    filter_commercial,
    filter_date_range,
    filter_line_status,
    scope_sales,
)
from salescope.operators.measures import (
    EXTENDED_MEASURES,
    approx_distinct,
    customer_material_month as _customer_material_month,
    discount_breakdown,
    extended_measures,
    measure_types,
)
from salescope.plans.scope import ALL_TERRITORIES, CREDIT_NOTE, DEFAULT_SCOPE, SALE, Scope

# The four totals most monthly views show.
TOTALS = {"CF": "caja_fisica", "GSI": "gsi", "DSCTO": "descuento", "NR": "nr"}


def _totals(measures: dict[str, str] = TOTALS, lines: str | None = "lineas") -> list[Column]:
    aggs = [F.count(F.lit(1)).alias(lines)] if lines else []
    return aggs + [F.sum(q(src)).alias(out) for out, src in measures.items()]


def customer_material_month(sales: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Sums per customer, material and stored ``yyyymm`` month over a period and KPI flag.

    Only the period and the KPI condition of ``scope`` apply: this grain feeds other systems and
    is not cut by territory, category or movement.
    """
    lines = filter_commercial(filter_date_range(sales, scope.start, scope.end), scope.kpi)
    return _customer_material_month(lines)


def discount_breakdown_monthly(sales: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Total, channel, promotion and combo discounts and the unexplained rest per month and gerencia."""
    lines = scope_sales(sales, scope).select(*calendar_parts(), "gerencia", "descuento", "descuento_canal", "descuento_promocion", "descuento_combo")
    return discount_breakdown(lines, ["ano", "mes", "gerencia"])


def extended_measures_monthly(
    sales: DataFrame, scope: Scope = DEFAULT_SCOPE, measures: Iterable[str] = EXTENDED_MEASURES
) -> DataFrame:
    """Sums of the fact's other amount columns per month and gerencia."""
    measures = list(measures)
    lines = scope_sales(sales, scope).select(*calendar_parts(), "gerencia", *measures)
    return extended_measures(lines, ["ano", "mes", "gerencia"], measures)


def territory_basis_totals(
    sales: DataFrame,
    customers: DataFrame | None = None,
    basis: str = "at_sale",
    scope: Scope = ALL_TERRITORIES,
) -> DataFrame:
    """Monthly totals per territory pair under an attribution basis.

    ``"at_sale"`` uses the fact's pair, ``"historia"`` and ``"venta"`` the fact's other pairs,
    and ``"current"`` the pair of the customer's current master row. Grand totals are the same
    under every basis; only the split changes.
    """
    if basis not in TERRITORY_BASES:
        raise ValueError(f"basis must be one of {tuple(TERRITORY_BASES)}")
    lines = scope_sales(sales, scope)
    keys = ["ano", "mes", "direccion", "gerencia"]
    if basis != "current":
        d, g = TERRITORY_BASES[basis]
        picked = lines.select(*calendar_parts(), q(d).alias("direccion"), q(g).alias("gerencia"), *TOTALS.values())
        return picked.groupBy(*keys).agg(*_totals())
    if customers is None:
        raise ValueError("the current basis needs the customer master")
    types = measure_types(sales, TOTALS.values())
    per_customer = lines.groupBy(*calendar_parts(), "cliente_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(m).alias(m) for m in TOTALS.values()]
    )
    current = current_customer_rows(customers, ["direccion", "gerencia"]).withColumnRenamed("cliente_id", "_k_cli")
    current = enrich.broadcast_if_bounded(current, customers.select("cliente_id"))
    joined = per_customer.join(current, per_customer["cliente_id"] == current["_k_cli"], "left")
    return joined.groupBy(*keys).agg(
        F.sum("_n").alias("lineas"), *[F.sum(m).cast(types[m]).alias(out) for out, m in TOTALS.items()]
    )


def movement_policy_totals(sales: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly totals under each movement policy: ``all``, ``sales`` and ``net``.

    Lines are summed once per month and movement class (sale, credit note, other), and each
    policy is a sum of classes, so the fact is scanned and shuffled once.
    """
    types = measure_types(sales, TOTALS.values())
    agr = F.col("agrupador")
    klass = F.when(agr == SALE, "sale").when(agr == CREDIT_NOTE, "credit").otherwise("other")
    lines = scope_sales(sales, scope.with_(movements="all"))
    by_class = lines.groupBy(*calendar_parts(), klass.alias("_class")).agg(*_totals(lines="_n"))
    policy_classes = {"all": ("sale", "credit", "other"), "sales": ("sale",), "net": ("sale", "credit")}
    stacked = by_class.select(
        "*",
        F.explode(
            F.array(*[F.when(F.col("_class").isin(*cls), F.lit(p)) for p, cls in policy_classes.items()])
        ).alias("policy"),
    ).where(F.col("policy").isNotNull())
    return stacked.groupBy("policy", "ano", "mes").agg(
        F.sum("_n").alias("lineas"), *[F.sum(out).cast(types[src]).alias(out) for out, src in TOTALS.items()]
    )


def document_class_totals(sales: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly totals per document class derived from the SAP document type."""
    lines = classify_documents(scope_sales(sales, scope))
    return lines.groupBy(*calendar_parts(), "document_class").agg(*_totals())


def kpi_flag_split(sales: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly totals of lines counting for official KPIs beside the excluded ones (NULL flag
    included); the two statuses partition the scope."""
    lines = scope_sales(sales, scope.with_(kpi="all"))
    status = F.when(F.col("indicadores_comerciales") == 1, "official").otherwise("excluded")
    return lines.groupBy(*calendar_parts(), status.alias("kpi_status")).agg(*_totals())


def weekly_territory_totals(sales: DataFrame, scope: Scope = ALL_TERRITORIES) -> DataFrame:
    """Weekly totals per territory using the stored week; a week spanning New Year gives one
    row per calendar year."""
    lines = scope_sales(sales, scope)
    return lines.groupBy(F.date_format("fecha_venta", "yyyy").alias("ano"), "semana", "direccion", "gerencia").agg(
        *_totals()
    )


def credit_note_share(sales: DataFrame, scope: Scope = ALL_TERRITORIES) -> DataFrame:
    """Share of gross sales reversed by credit notes, per month and gerencia."""
    types = measure_types(sales, ["gsi"])
    lines = scope_sales(sales, scope)
    agr = F.col("agrupador")
    totals = lines.groupBy(*calendar_parts(), "gerencia").agg(
        F.sum(F.when(agr == SALE, F.col("gsi"))).cast(types["gsi"]).alias("GSI_venta"),
        F.sum(F.when(agr == CREDIT_NOTE, F.col("gsi"))).cast(types["gsi"]).alias("GSI_nc"),
    )
    share = F.try_divide(-F.col("GSI_nc").cast("double"), F.col("GSI_venta").cast("double"))
    return totals.select("*", share.alias("share"))


def active_customers_monthly(sales: DataFrame, scope: Scope = DEFAULT_SCOPE.with_(movements="sales")) -> DataFrame:
    """Distinct buying customers per month and gerencia (exact)."""
    lines = scope_sales(sales, scope)
    return lines.groupBy(*calendar_parts(), "gerencia").agg(F.count_distinct("cliente_id").alias("clientes"))


def active_customers_monthly_approx(
    sales: DataFrame, scope: Scope = DEFAULT_SCOPE.with_(movements="sales"), lg_k: int = 14
) -> DataFrame:
    """A HyperLogLog estimate of the distinct buying customers per month and gerencia.

    No customer id is shuffled: each task sends one sketch per group.
    """
    lines = scope_sales(sales, scope)
    return lines.groupBy(*calendar_parts(), "gerencia").agg(approx_distinct(F.col("cliente_id"), lg_k).alias("clientes_aprox"))


def compare_porte(lines: DataFrame, grain: Sequence[str | Column]) -> DataFrame:
    """Summed ``porte`` and ``porte`` per case beside the final price per case at any grain.

    No formula between them is assumed; ``diferencia`` only sets them side by side.
    """
    totals = lines.groupBy(*grain).agg(
        F.sum("caja_fisica").alias("CF"), F.sum("gsi").alias("GSI"), F.sum("descuento").alias("DSCTO"), F.sum("porte").alias("PORTE")
    )
    final = per_case("GSI", "CF") + per_case("DSCTO", "CF")
    porte_cf = per_case("PORTE", "CF")
    return totals.select("*", final.alias("PTR_Final"), porte_cf.alias("porte_cf"), (porte_cf - final).alias("diferencia"))


def porte_comparison(sales: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """:func:`compare_porte` per month and material over a scope."""
    return compare_porte(scope_sales(sales, scope), [*calendar_parts(), F.col("material_id")])


def customer_territory_moves(sales: DataFrame, customers: DataFrame, scope: Scope = ALL_TERRITORIES) -> DataFrame:
    """Customers with lines booked under a gerencia other than their current one.

    Lines are first counted and summed per (customer, booked gerencia), then compared with the
    current gerencia (NULL equal to NULL); customers without a master row are left out.
    """
    types = measure_types(sales, ["gsi"])
    per_pair = scope_sales(sales, scope).groupBy("cliente_id", "gerencia").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("gsi").alias("_gsi")
    )
    current = current_customer_rows(customers, ["gerencia"]).select(
        F.col("cliente_id").alias("_k_cli"), F.col("gerencia").alias("gerencia_actual")
    )
    current = enrich.broadcast_if_bounded(current, customers.select("cliente_id"))
    moved = per_pair.join(current, per_pair["cliente_id"] == current["_k_cli"], "inner").where(
        differs("gerencia", "gerencia_actual")
    )
    return moved.groupBy("cliente_id", "gerencia_actual").agg(
        F.sum("_n").alias("lineas_movidas"), F.sum("_gsi").cast(types["gsi"]).alias("gsi_movido")
    )


def sales_after_closure(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers billed after the closing date (``fecha_baja``) of their current master row."""
    types = measure_types(sales, ["gsi"])
    closed = current_customer_rows(customers, ["fecha_baja"]).where(F.col("fecha_baja").isNotNull())
    closed = closed.select(F.col("cliente_id").alias("_k_cli"), "fecha_baja")
    closed = enrich.broadcast_if_bounded(closed, customers.select("cliente_id"))
    per_day = sales.groupBy("cliente_id", "fecha_venta").agg(F.count(F.lit(1)).alias("_n"), F.sum("gsi").alias("_gsi"))
    late = per_day.join(closed, per_day["cliente_id"] == closed["_k_cli"], "inner").where(
        F.col("fecha_venta") > F.col("fecha_baja")
    )
    return late.groupBy("cliente_id", "fecha_baja").agg(
        F.sum("_n").alias("lineas"),
        F.sum("_gsi").cast(types["gsi"]).alias("gsi"),
        F.max("fecha_venta").alias("ultima_venta"),
    )


def valid_lines(sales: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Lines whose ``estado_venta`` is one of the given final, valid statuses."""
    return filter_line_status(sales, statuses)


__all__ = [
    "active_customers_monthly",
    "active_customers_monthly_approx",
    "credit_note_share",
    "customer_material_month",
    "customer_territory_moves",
    "discount_breakdown_monthly",
    "document_class_totals",
    "extended_measures_monthly",
    "kpi_flag_split",
    "movement_policy_totals",
    "porte_comparison",
    "sales_after_closure",
    "territory_basis_totals",
    "valid_lines",
    "weekly_territory_totals",
]
