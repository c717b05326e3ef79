"""Analyses behind commercial decisions: coverage, customer turnover, prices and growth.

Each one first sums the fact to the grain that it needs (customer and month, or product and
territory), with map-side combines. Only those sums meet a master or a window, so a key account
or a best-selling product reaches them as a few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.functions.columns import SUM_TYPE, calendar_parts, month_key, per_case, q
from salescope.operators.enrich import TERRITORY_BASES, broadcast_if_bounded, current_customer_rows
from salescope.operators.filters import scope_sales
from salescope.plans.scope import DEFAULT_SCOPE, Scope

# Before any sale; Spark cannot take earlier years from Python.
FIRST_DAY = dt.date(1000, 1, 1)
PURCHASES = DEFAULT_SCOPE.with_(movements="sales")


def two_years(year: int, territory: str | None) -> Scope:
    """The scope of a comparison of ``year`` with the year before."""
    return Scope(start=dt.date(year - 1, 1, 1), end=dt.date(year, 12, 31), territory=territory)


def brand_coverage(sales: DataFrame, skus: DataFrame, scope: Scope = PURCHASES) -> DataFrame:
    """Share of each gerencia's buying customers that bought each brand, per month.

    A material has every distinct ``marca`` that the SKU master gives it, and NULL if it has none.
    """
    keys = ["ano", "mes", "gerencia"]
    bought = scope_sales(sales, scope).select(*calendar_parts(), "gerencia", "cliente_id", "material_id").distinct()
    brands = skus.select(F.col("sku").alias("_sku"), "marca").distinct()
    per_brand = (
        bought.join(broadcast_if_bounded(brands), F.col("material_id") == F.col("_sku"), "left")
        .groupBy(*keys, "marca").agg(F.count_distinct("cliente_id").alias("clientes"))
    )
    totals = bought.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count_distinct("cliente_id").alias("clientes_total"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return per_brand.join(totals, same).select(
        *keys, "marca", "clientes", "clientes_total", per_case("clientes", "clientes_total").alias("cobertura")
    )


def customer_lifecycle(sales: DataFrame, scope: Scope = PURCHASES) -> DataFrame:
    """Customers won, kept, recovered and lost in each month of ``scope``, with their net revenue.

    Purchases before the scope's period count as history. A lost customer appears in the first
    month without a purchase, with the revenue of the month before. Lines without a customer are
    left out.
    """
    purchases = scope_sales(sales, scope.with_(start=FIRST_DAY)).where(F.col("cliente_id").isNotNull())
    months = purchases.groupBy("cliente_id", F.trunc("fecha_venta", "month").alias("month")).agg(F.sum("nr").alias("nr"))
    in_order = Window.partitionBy("cliente_id").orderBy("month")
    before, after, following = F.lag("month").over(in_order), F.lead("month").over(in_order), F.add_months("month", 1)
    buying = F.when(before.isNull(), "nuevo").when(F.add_months(before, 1) == F.col("month"), "retenido").otherwise("recuperado")
    lost = F.when(~after.eqNullSafe(following), "perdido")
    states = months.select(
        "nr",
        F.array(
            F.struct(F.col("month").alias("month"), buying.alias("situacion")),
            F.struct(following.alias("month"), lost.alias("situacion")),
        ).alias("states"),
    ).select("nr", F.inline("states"))
    return (
        states.where(F.col("situacion").isNotNull() & F.col("month").between(F.trunc(F.lit(scope.start), "month"), F.lit(scope.end)))
        .groupBy(*calendar_parts("month"), "situacion")
        .agg(F.count(F.lit(1)).alias("clientes"), F.sum("nr").cast(SUM_TYPE).alias("NR"))
    )


def customer_price_dispersion(sales: DataFrame, scope: Scope = PURCHASES) -> DataFrame:
    """Spread of the customers' final prices per case, per month and material.

    Percentiles are exact prices, never interpolated. A window sorts one row per customer that
    bought the material in the month, however many lines there are.
    """
    keys = ["ano", "mes", "material_id"]
    prices = (
        scope_sales(sales, scope).groupBy(*calendar_parts(), "material_id", "cliente_id")
        .agg(F.sum("caja_fisica").alias("CF"), F.sum("gsi").alias("GSI"), F.sum("descuento").alias("DSCTO"))
        .where(F.col("CF") > 0)
        .select(*keys, (per_case("GSI", "CF") + per_case("DSCTO", "CF")).alias("precio"))
        .where(F.col("precio").isNotNull())
        .withColumn("reached", F.cume_dist().over(Window.partitionBy(*keys).orderBy("precio")))
    )

    def percentile(share: float) -> Column:
        return F.min(F.when(F.col("reached") >= share, F.col("precio")))

    return prices.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("clientes"),
        F.min("precio").alias("precio_min"),
        *[percentile(p / 100).alias(f"precio_p{p}") for p in (10, 50, 90)],
        F.max("precio").alias("precio_max"),
    )


def price_volume_mix(sales: DataFrame, year: int = 2026, territory: str | None = DEFAULT_SCOPE.territory) -> DataFrame:
    """Each gerencia's change in discounted sales against the year before, split into indices.

    Products with positive cases and amounts in both years are comparable. For them the volume,
    price and mix indices multiply to the change in their amount; the ``resto`` columns hold the
    amounts of all other products.
    """
    current = F.year("fecha_venta") == year
    cases, amount = F.coalesce("caja_fisica", F.lit(0)), F.coalesce("gsi", F.lit(0)) + F.coalesce("descuento", F.lit(0))
    products = scope_sales(sales, two_years(year, territory)).groupBy("gerencia", "material_id").agg(
        F.sum(F.when(~current, cases).otherwise(0)).alias("q0"),
        F.sum(F.when(current, cases).otherwise(0)).alias("q1"),
        F.sum(F.when(~current, amount).otherwise(0)).alias("v0"),
        F.sum(F.when(current, amount).otherwise(0)).alias("v1"),
    )
    comparable = (F.col("q0") > 0) & (F.col("q1") > 0) & (F.col("v0") > 0) & (F.col("v1") > 0)

    def total(column: str, kept: Column) -> Column:
        return F.sum(F.when(kept, F.col(column)).otherwise(0)).cast(SUM_TYPE)

    at_old_prices = F.col("q1").cast("double") * per_case("v0", "q0")
    sums = products.groupBy("gerencia").agg(
        F.count_if(comparable).alias("productos"),
        total("q0", comparable).alias("CF_anterior"),
        total("q1", comparable).alias("CF_actual"),
        total("v0", comparable).alias("importe_anterior"),
        total("v1", comparable).alias("importe_actual"),
        total("v0", ~comparable).alias("resto_anterior"),
        total("v1", ~comparable).alias("resto_actual"),
        F.sum(F.when(comparable, at_old_prices)).alias("_p"),
    )
    volume = per_case("CF_actual", "CF_anterior")
    return sums.select(
        *[c for c in sums.columns if c != "_p"],
        volume.alias("indice_volumen"),
        per_case("importe_actual", "_p").alias("indice_precio"),
        per_case("_p", F.col("importe_anterior").cast("double") * volume).alias("indice_mezcla"),
    )


def sku_master_freshness(materials: DataFrame, skus: DataFrame, sales: DataFrame) -> DataFrame:
    """Products by creation month: how many the hand-kept SKU master classifies, and what the rest sold."""
    products = materials.where(F.col("material_id").isNotNull()).groupBy("material_id").agg(
        month_key(F.min("fecha_creacion")).alias("mes_alta")
    )
    classified = skus.select(F.col("sku").alias("material_id"), F.lit(True).alias("classified")).distinct()
    sold = sales.groupBy("material_id").agg(F.sum("gsi").alias("gsi"), F.max("fecha_venta").alias("last"), F.count(F.lit(1)).alias("n"))
    missing = F.col("classified").isNull()
    return products.join(classified, "material_id", "left").join(sold, "material_id", "left").groupBy("mes_alta").agg(
        F.count(F.lit(1)).alias("productos"),
        F.count("classified").alias("clasificados"),
        F.count_if(missing & F.col("n").isNotNull()).alias("vendidos_sin_clasificar"),
        F.sum(F.when(missing, F.col("gsi"))).cast(SUM_TYPE).alias("gsi_sin_clasificar"),
        F.max(F.when(missing, F.col("last"))).alias("ultima_venta"),
    )


def territory_evolution(sales: DataFrame, customers: DataFrame, year: int = 2026) -> DataFrame:
    """Volume and net revenue of each territory beside the year before, under every territory basis.

    A territory that grows at sale but not under ``current`` has gained customers, not sales. Lines
    are summed once per customer and booked territories, then counted under each basis.
    """
    booked = {basis: TERRITORY_BASES[basis] for basis in ("at_sale", "historia", "venta")}
    is_current = F.year("fecha_venta") == year
    measures = {
        f"{name}_{when}": F.sum(F.when(chosen, F.col(name.lower())))
        for name in ("HL", "NR") for when, chosen in (("actual", is_current), ("anterior", ~is_current))
    }
    rolled = scope_sales(sales, two_years(year, None)).groupBy("cliente_id", *[c for pair in booked.values() for c in pair]).agg(
        *[total.alias(name) for name, total in measures.items()]
    )
    now = current_customer_rows(customers, ["direccion", "gerencia"]).select(
        F.col("cliente_id").alias("_k_cli"), F.col("direccion").alias("_direccion"), F.col("gerencia").alias("_gerencia")
    )
    now = broadcast_if_bounded(now, customers.select("cliente_id"))
    pairs = [
        F.struct(F.lit(basis).alias("basis"), q(d).alias("direccion"), q(g).alias("gerencia"))
        for basis, (d, g) in {**booked, "current": ("_direccion", "_gerencia")}.items()
    ]
    totals = (
        rolled.join(now, F.col("cliente_id") == F.col("_k_cli"), "left").select(*measures, F.inline(F.array(*pairs)))
        .groupBy("basis", "direccion", "gerencia").agg(*[F.sum(m).cast(SUM_TYPE).alias(m) for m in measures])
    )
    return totals.select("*", (per_case("NR_actual", "NR_anterior") - 1).alias("var_nr"))
