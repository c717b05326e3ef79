"""Reports over the scoped, enriched sales fact.

Each report is ``scope_sales`` followed by master joins, a grouping and result expressions;
all of it is one declarative plan that Catalyst optimises as a whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import CORE_MEASURES, calendar_parts, price_columns, q
from salescope.operators import enrich
from salescope.operators.enrich import (
    CUSTOMER_REPORT_FIELDS,
    ENRICHED_CUSTOMER_FIELDS,
    ENRICHED_FACT_COLUMNS,
    ENRICHED_MATERIAL_FIELDS,
    ENRICHED_MEASURES,
    ENRICHED_SKU_FIELDS,
    MATERIAL_REPORT_FIELDS,
    SKU_REPORT_FIELDS,
    current_customer_rows,
    enrich_sales,
    enrich_weighted,
)
from salescope.operators.filters import scope_sales
from salescope.operators.measures import (
    approx_count_grain,
    count_grain,
    measure_types,
    sum_measures,
    weighted_lines,
    weighted_sum,
)
from salescope.plans.scope import DEFAULT_SCOPE, Scope, Star

CORE_COLUMNS = list(CORE_MEASURES.values())

# The monthly brand/pack report's keys, in output order.
MONTHLY_KEYS = [
    "direccion",
    "gerencia",
    "centro",
    "UN_META",
    "UN_1YP",
    "agrupador",
    "estratificacion",
    "marca",
    "marca_gpa",
    "pack",
    "material_id",
    "nombre_sku",
    "Agrupador (Sku)",
    "Agrupador (Tipo 2.0)",
    "premium",
    "multipack",
    "ano",
    "mes",
]
# The daily version adds the day and the stored week, and takes gerencia from the customer.
DAILY_KEYS = MONTHLY_KEYS + ["dia", "semana"]


def _calendar(level: str = "month") -> list[tuple[str, Column]]:
    return list(zip(("ano", "mes", "dia"), calendar_parts(level=level)))


def _monthly_fact_keys() -> list:
    return [
        "direccion",
        "gerencia",
        ("UN_1YP", F.col("unidad_negocio_revenue_1yp")),
        "agrupador",
        "estratificacion",
        "material_id",
        *_calendar("month"),
    ]


def customers_as(star: Star, mode: str) -> Star:
    """The star with its customer master reduced to one row per customer.

    ``"snapshots"`` keeps every snapshot row, as the reports' joins do by default (each one
    repeats a line); ``"latest"`` keeps each customer's current row; a ``yyyymm`` string keeps
    that month's snapshot, de-duplicated.
    """
    if mode == "snapshots":
        return star
    columns = ["direccion", "gerencia", "centro", "unidad_negocio_revenue_volumen_meta", "mes"]
    if mode == "latest":
        reduced = current_customer_rows(star.customers, columns)
    else:
        snapshot = star.customers.where(F.col("mes") == F.lit(mode))
        reduced = current_customer_rows(snapshot, columns)
    return Star(sales=star.sales, customers=reduced, materials=star.materials, skus=star.skus)


def _monthly_enriched(star: Star, scope: Scope, measures: Sequence[str]) -> DataFrame:
    lines = scope_sales(star.sales, scope)
    return enrich_weighted(
        lines,
        star,
        keep=_monthly_fact_keys(),
        measures=measures,
        customer_fields=CUSTOMER_REPORT_FIELDS,
        material_fields=MATERIAL_REPORT_FIELDS,
        sku_fields=SKU_REPORT_FIELDS,
    )


def report_lines(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The scoped lines with all keys of :func:`brand_pack_monthly`, some lines pre-aggregated, and no measures."""
    return _monthly_enriched(star, scope, [])


def with_prices(totals: DataFrame) -> DataFrame:
    """Append ``PTR_Base``, ``Dscto_CF`` and ``PTR_Final`` computed from the summed measures."""
    return totals.select("*", *price_columns())


def brand_pack_monthly(star: Star, scope: Scope = DEFAULT_SCOPE, customer_rows: str = "snapshots") -> DataFrame:
    """The monthly brand/pack report: 18 keys, seven sums and three per-case prices.

    Lines are scoped, joined to the customer (centre, business unit), material (SKU name) and
    revenue-SKU (brand, pack, groupings, premium, multipack) masters with left joins and no
    month condition, then summed. Credit notes stay as their own negative rows.

    With the default ``customer_rows="snapshots"`` every customer snapshot row repeats a line,
    so sums count a customer's lines once per snapshot; ``"latest"`` or a ``yyyymm`` month joins
    one row per customer instead (see :func:`customers_as`).
    """
    star = customers_as(star, customer_rows)
    types = measure_types(star.sales, CORE_COLUMNS)
    enriched = _monthly_enriched(star, scope, CORE_COLUMNS)
    totals = sum_measures(enriched, MONTHLY_KEYS, CORE_MEASURES, types, weight=enrich.WEIGHT)
    return with_prices(totals)


def monthly_grain_size(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """How many rows :func:`brand_pack_monthly` would have, without summing anything."""
    return count_grain(_monthly_enriched(star, scope, []), MONTHLY_KEYS)


def monthly_grain_size_approx(star: Star, scope: Scope = DEFAULT_SCOPE, lg_k: int = 16) -> DataFrame:
    """A sketch-based estimate of :func:`monthly_grain_size` for very wide scopes."""
    return approx_count_grain(_monthly_enriched(star, scope, []), MONTHLY_KEYS, lg_k)


def _daily_enriched(star: Star, scope: Scope, measures: Sequence[str]) -> DataFrame:
    lines = scope_sales(star.sales, scope)
    fact_keys = [k for k in _monthly_fact_keys() if k != "gerencia"] + [_calendar("day")[-1], "semana"]
    return enrich_weighted(
        lines,
        star,
        keep=fact_keys,
        measures=measures,
        customer_fields={"gerencia": "gerencia", **CUSTOMER_REPORT_FIELDS},
        material_fields=MATERIAL_REPORT_FIELDS,
        sku_fields=SKU_REPORT_FIELDS,
    )


def daily_grain_size(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Rows of a daily version of the report, with the customer's master ``gerencia``.

    The scope and the ``direccion`` key still use the fact's at-sale territory; only
    ``gerencia`` comes from the customer master, one value per matching snapshot row.
    """
    return count_grain(_daily_enriched(star, scope, []), DAILY_KEYS)


def brand_pack_daily(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The daily report :func:`daily_grain_size` sizes: its 20 keys, the seven sums and the three
    per-case prices, with ``gerencia`` from the customer master."""
    types = measure_types(star.sales, CORE_COLUMNS)
    enriched = _daily_enriched(star, scope, CORE_COLUMNS)
    return with_prices(sum_measures(enriched, DAILY_KEYS, CORE_MEASURES, types, weight=enrich.WEIGHT))


# ---------------------------------------------------------------------------------------------
# Any grain of the enriched lines.

ENRICHED_SOURCES: dict[str, tuple[str, str]] = {
    **{c: ("fact", c) for c in (*ENRICHED_FACT_COLUMNS, *ENRICHED_MEASURES)},
    **{out: ("customer", src) for out, src in ENRICHED_CUSTOMER_FIELDS.items()},
    **{out: ("material", src) for out, src in ENRICHED_MATERIAL_FIELDS.items()},
    **{out: ("sku", src) for out, src in ENRICHED_SKU_FIELDS.items()},
}


def _grain_fields(grain: Sequence[str], unused: Mapping | None) -> tuple[list[str], dict]:
    unknown = [g for g in grain if g not in ENRICHED_SOURCES]
    if unknown:
        raise ValueError(f"not columns of the enriched lines: {unknown}")
    fields: dict[str, dict[str, str] | None] = {"customer": None, "material": None, "sku": None}
    fact = []
    for g in grain:
        side, src = ENRICHED_SOURCES[g]
        if side == "fact":
            fact.append(g)
        else:
            fields[side] = {**(fields[side] or {}), g: src}
    if unused is not None:
        fields = {k: (v if v is not None else dict(unused)) for k, v in fields.items()}
    return fact, fields


def enriched_lines(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Scoped lines with the master attributes every report uses, one row per matching
    combination of master rows (the literal left joins)."""
    return enrich_sales(star, scope_sales(star.sales, scope))


MONTH_CUSTOMER_FIELDS = {
    "centro": "centro",
    "UN_META": "unidad_negocio_revenue_volumen_meta",
    "gerencia_cliente": "gerencia",
    "direccion_cliente": "direccion",
}


def lines_with_month_customer(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Scoped lines with the customer attributes of their own month's snapshot.

    The snapshot of the line's stored ``mes`` is joined, de-duplicated to one row per month and
    customer, so no line is repeated; lines whose month has no snapshot get NULL attributes.
    """
    lines = scope_sales(star.sales, scope).select(*ENRICHED_FACT_COLUMNS, *ENRICHED_MEASURES)
    return enrich.join_customer_snapshot(lines, star.customers, "same_month", MONTH_CUSTOMER_FIELDS)


def grain_size_any(star: Star, scope: Scope = DEFAULT_SCOPE, grain: Sequence[str] = ("cliente_id", "material_id", "mes")) -> DataFrame:
    """Distinct tuples of any enriched-line columns; only the masters the grain reads are joined."""
    fact, fields = _grain_fields(grain, None)
    enriched = enrich_weighted(
        scope_sales(star.sales, scope),
        star,
        keep=fact,
        customer_fields=fields["customer"],
        material_fields=fields["material"],
        sku_fields=fields["sku"],
    )
    return count_grain(enriched, list(grain))


def priced_totals_at_grain(star: Star, scope: Scope = DEFAULT_SCOPE, grain: Sequence[str] = ("mes", "marca", "pack")) -> DataFrame:
    """Sums and per-case prices at any enriched-line grain.

    Masters outside the grain still repeat lines as the literal joins do, so their multiplicity
    is joined even when none of their attributes is.
    """
    fact, fields = _grain_fields(grain, {})
    types = measure_types(star.sales, CORE_COLUMNS)
    enriched = enrich_weighted(
        scope_sales(star.sales, scope),
        star,
        keep=fact,
        measures=CORE_COLUMNS,
        customer_fields=fields["customer"],
        material_fields=fields["material"],
        sku_fields=fields["sku"],
    )
    return with_prices(sum_measures(enriched, list(grain), CORE_MEASURES, types, weight=enrich.WEIGHT))


def report_inflation_check(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Scoped fact lines and gross sales per month beside the rows the monthly report sums.

    ``factor`` above 1 shows sums inflated by repeated master keys.
    """
    types = measure_types(star.sales, ["gsi"])
    lines = scope_sales(star.sales, scope)
    enriched = enrich_weighted(
        lines,
        star,
        keep=_calendar("month"),
        measures=["gsi"],
        customer_fields={},
        material_fields={},
        sku_fields={},
    )
    totals = enriched.groupBy("ano", "mes").agg(
        F.sum(F.col(enrich.LINES)).alias("lineas_fact"),
        weighted_lines().alias("lineas_reporte"),
        F.sum("gsi").cast(types["gsi"]).alias("GSI_fact"),
        weighted_sum("gsi", types["gsi"]).alias("GSI_reporte"),
    )
    factor = F.try_divide(F.col("GSI_reporte").cast("double"), F.col("GSI_fact").cast("double"))
    return totals.select("ano", "mes", "lineas_fact", "lineas_reporte", "GSI_fact", "GSI_reporte", factor.alias("factor"))


# ---------------------------------------------------------------------------------------------
# Attribute reports.


def sales_by_customer_segment(
    star: Star,
    scope: Scope = DEFAULT_SCOPE,
    attributes: Sequence[str] = ("canal", "subcanal"),
) -> DataFrame:
    """Sums and prices by customer attributes from each customer's current master row.

    Lines are first summed per customer, so a key account with a third of the lines is one
    partial row per task before the join; the current rows are one per customer, so the join
    never repeats a line.
    """
    types = measure_types(star.sales, CORE_COLUMNS)
    lines = scope_sales(star.sales, scope)
    per_customer = lines.groupBy("cliente_id").agg(*[F.sum(m).alias(m) for m in CORE_COLUMNS])
    current = current_customer_rows(star.customers, list(attributes)).withColumnRenamed("cliente_id", "_k_cli")
    current = enrich.broadcast_if_bounded(current, star.customers.select("cliente_id"))
    joined = per_customer.join(current, per_customer["cliente_id"] == current["_k_cli"], "left")
    totals = sum_measures(joined, list(attributes), CORE_MEASURES, types)
    return with_prices(totals)


DEFAULT_PRODUCT_ATTRIBUTES = {"familia": ("material", "familia"), "price_segment_obppc": ("sku", "price_segment_obppc")}


def sales_by_product_attribute(
    star: Star,
    scope: Scope = DEFAULT_SCOPE,
    attributes: Mapping[str, tuple[str, str]] = DEFAULT_PRODUCT_ATTRIBUTES,
) -> DataFrame:
    """Sums and prices by material and revenue-SKU attributes.

    ``attributes`` maps each output column to ``("material" | "sku", master column)``. Each
    matching master row repeats a line, as a left join would.
    """
    material = {out: src for out, (side, src) in attributes.items() if side == "material"}
    sku = {out: src for out, (side, src) in attributes.items() if side == "sku"}
    types = measure_types(star.sales, CORE_COLUMNS)
    enriched = enrich_weighted(
        scope_sales(star.sales, scope),
        star,
        keep=[],
        measures=CORE_COLUMNS,
        material_fields=material,
        sku_fields=sku,
    )
    totals = sum_measures(enriched, list(attributes), CORE_MEASURES, types, weight=enrich.WEIGHT)
    return with_prices(totals)


def year_over_year_brand(star: Star, year: int = 2026, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Volume and net revenue per SKU-master brand and calendar month, year ``year`` beside the
    year before; ``var_hl`` is the volume change ratio.

    The scope's territory, categories and KPI flag apply; its period is replaced by the two
    calendar years.
    """
    two_years = scope.with_(start=dt.date(year - 1, 1, 1), end=dt.date(year, 12, 31))
    types = measure_types(star.sales, ["hl", "nr"])
    lines = scope_sales(star.sales, two_years).select(
        "material_id",
        F.year("fecha_venta").alias("_y"),
        F.date_format("fecha_venta", "MM").alias("mes"),
        "hl",
        "nr",
    )
    enriched = enrich_weighted(lines, star, keep=["_y", "mes"], measures=["hl", "nr"], sku_fields={"marca": "marca"})

    def in_year(y: int, m: str) -> Column:
        return F.sum(F.when(F.col("_y") == y, q(m) * F.col(enrich.WEIGHT))).cast(types[m])

    totals = enriched.groupBy("marca", "mes").agg(
        in_year(year, "hl").alias("HL_actual"),
        in_year(year - 1, "hl").alias("HL_anterior"),
        in_year(year, "nr").alias("NR_actual"),
        in_year(year - 1, "nr").alias("NR_anterior"),
    )
    var = F.try_divide(F.col("HL_actual").cast("double"), F.col("HL_anterior").cast("double")) - F.lit(1.0)
    return totals.select("*", var.alias("var_hl"))


def sku_reclassification_impact(diff: DataFrame, sales: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Scoped lines, volume and net revenue of the SKUs an upload adds, drops or reclassifies.

    ``diff`` is the output of :func:`~salescope.sources.sku_upload.sku_upload_diff`. Lines are
    summed per material first, so the join is one row per SKU on each side.
    """
    types = measure_types(sales, ["hl", "nr"])
    moved = diff.where(F.col("status").isin("changed", "added", "removed")).select("sku", "status")
    per_material = scope_sales(sales, scope).groupBy("material_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("hl").alias("_hl"), F.sum("nr").alias("_nr")
    )
    joined = moved.join(per_material, moved["sku"] == per_material["material_id"], "left")
    return joined.select(
        "sku",
        "status",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("lineas"),
        F.col("_hl").cast(types["hl"]).alias("HL"),
        F.col("_nr").cast(types["nr"]).alias("NR"),
    )


__all__ = [
    "DAILY_KEYS",
    "MONTHLY_KEYS",
    "brand_pack_daily",
    "brand_pack_monthly",
    "daily_grain_size",
    "enriched_lines",
    "grain_size_any",
    "monthly_grain_size",
    "monthly_grain_size_approx",
    "priced_totals_at_grain",
    "report_inflation_check",
    "sales_by_customer_segment",
    "sales_by_product_attribute",
    "with_prices",
    "year_over_year_brand",
]
