"""Data audits: the facts about keys, joins, codes and loads that the reports rest on.

Each audit is a distributed aggregation that returns its findings as a DataFrame. Results are
small (one row per column, month, master or problem), and every grouping is combined map-side
before it is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    TimestampType,
)

from salescope.functions.columns import CREDIT_NOTE_CODES, DOCUMENT_CLASSES, differs, month_key, net_revenue, q, utc_date
from salescope.operators import enrich
from salescope.operators.enrich import TERRITORY_BASES, current_customer_rows, territory_differs
from salescope.operators.filters import scope_sales
from salescope.operators.measures import approx_distinct, sum_type, tuple_hash
from salescope.plans.scope import ALL_TERRITORIES, CATEGORIES, CREDIT_NOTE, DEFAULT_SCOPE, SALE, Scope, Star


def _stack(rows: Sequence[Column]) -> Column:
    """Turn a list of struct columns into one output row each (an in-row unpivot)."""
    return F.inline(F.array(*rows))


# ---------------------------------------------------------------------------------------------
# Column profiles and keys.


def _value_key(dtype: DataType, column: str) -> tuple[Column, Column]:
    """A column's values as ``(number, text)`` for one shared unpivoted pair of columns.

    Integers, booleans, dates, timestamps and decimals of up to 18 digits map one-to-one onto a
    64-bit integer, which is cheaper to group than text; other values become text, with ``-0.0``
    folded into ``0.0`` so that text equality matches value equality. NULL stays NULL.
    """
    c = q(column)
    none_n, none_t = F.lit(None).cast("long"), F.lit(None).cast("string")
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType, BooleanType)):
        return c.cast("long"), none_t
    if isinstance(dtype, DateType):
        return F.unix_date(c).cast("long"), none_t
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c), none_t
    if isinstance(dtype, DecimalType) and dtype.precision <= 18:
        return (c * F.lit(10**dtype.scale)).cast("long"), none_t
    if isinstance(dtype, (DoubleType, FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return none_n, c.cast("string")


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One ``(columna, n, t)`` row per input row and column, generated inside the scan stage."""
    types = {f.name: f.dataType for f in df.schema.fields}
    args = []
    for c in columns:
        n, t = _value_key(types[c], c)
        args += [F.lit(c), n, t]
    return df.select(F.stack(F.lit(len(columns)), *args).alias("columna", "n", "t"))


def _with_every_column(profile: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The profile with a row of zeros for each column that an empty table leaves out."""
    names = profile.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("columna"))
    return names.join(profile, "columna", "left").fillna(0)


def profile_table(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values per column, names kept as stored.

    Rows are unpivoted to ``(column, value)`` inside the scan stage and de-duplicated per column
    map-side, so each task ships each column's distinct values once; a second, small roll-up
    counts them.
    """
    columns = list(df.columns if columns is None else columns)
    per_value = _unpivot(df, columns).groupBy("columna", "n", "t").agg(F.count(F.lit(1)).alias("_k"))
    present = F.col("n").isNotNull() | F.col("t").isNotNull()
    profile = per_value.groupBy("columna").agg(
        F.sum("_k").cast("long").alias("filas"),
        F.coalesce(F.sum(F.when(~present, F.col("_k"))), F.lit(0)).cast("long").alias("nulos"),
        F.count_if(present).alias("distintos"),
    )
    return _with_every_column(profile, columns)


def profile_table_approx(df: DataFrame, columns: Iterable[str] | None = None, lg_k: int = 14) -> DataFrame:
    """The column profile with HyperLogLog distinct estimates and exact row and NULL counts.

    Each task keeps one sketch per column and only the sketches are shuffled, so the cost does
    not grow with the number of distinct values.
    """
    columns = list(df.columns if columns is None else columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    measures = []
    for i, c in enumerate(columns):
        n, t = _value_key(types[c], c)
        key = F.when(t.isNotNull(), F.xxhash64(t)).otherwise(n)
        measures += [F.count_if(q(c).isNull()).alias(f"_n{i}"), approx_distinct(key, lg_k).alias(f"_d{i}")]
    totals = df.agg(F.count(F.lit(1)).alias("filas"), *measures)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("columna"), F.col("filas"), F.col(f"_n{i}").alias("nulos"),
                F.coalesce(F.col(f"_d{i}"), F.lit(0)).alias("distintos_aprox"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return totals.select(F.inline(rows))


def audit_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Whether ``key`` identifies rows: rows, distinct keys (NULL a value), repeated keys, rows on
    repeated keys and the most rows on one key."""
    per_key = df.groupBy(*[q(k) for k in key]).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    out = per_key.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("filas"),
        F.count(F.lit(1)).alias("claves"),
        F.count_if(n > 1).alias("claves_repetidas"),
        F.coalesce(F.sum(F.when(n > 1, n)), F.lit(0)).cast("long").alias("filas_repetidas"),
        F.coalesce(F.max(n), F.lit(0)).cast("long").alias("max_filas"),
    )
    return out


def customer_snapshot_audit(customers: DataFrame) -> DataFrame:
    """Per snapshot month: rows, customers, customers with several rows, and exact copies.

    Whole rows are grouped first (NULL equal to NULL), which both counts exact copies and
    shrinks the data before the per-customer and per-month roll-ups.
    """
    whole = customers.groupBy(*[q(c) for c in customers.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per_customer = whole.groupBy("mes", "cliente_id").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return per_customer.groupBy("mes").agg(
        F.sum("_rows").cast("long").alias("filas"),
        F.count(F.lit(1)).alias("clientes"),
        F.count_if(F.col("_rows") > 1).alias("clientes_repetidos"),
        (F.sum("_rows") - F.sum("_distinct")).cast("long").alias("copias_exactas"),
    )


def exact_repeat_lines(sales: DataFrame) -> DataFrame:
    """Fact rows occurring more than once with every column equal (NULL equal to NULL).

    Whole rows are first counted by a 64-bit hash, which shuffles a few bytes per row instead of
    the row; only rows whose hash repeats are then grouped on every column, so the result is
    exact and hash collisions cannot create or merge copies.
    """
    row_hash = tuple_hash(sales.columns).alias("_h")
    repeated = sales.select(row_hash).groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    candidates = sales.withColumn("_h", tuple_hash(sales.columns)).join(repeated.select("_h"), "_h", "left_semi")
    whole = candidates.groupBy(*[q(c) for c in sales.columns]).agg(F.count(F.lit(1)).alias("copias"))
    return whole.where(F.col("copias") > 1).select("numero_documento_venta", "posicion_venta", "fecha_carga", "copias")


# ---------------------------------------------------------------------------------------------
# Joins and keys between the fact and its masters.

MASTER_KEYS = (
    ("dm_material", "materials", "material_id", "material_id"),
    ("dm_cliente", "customers", "cliente_id", "cliente_id"),
    ("revenue_maestro_sku", "skus", "sku", "material_id"),
)


def audit_join(lines: DataFrame, master: DataFrame, master_key: str, line_key: str, label: str) -> DataFrame:
    """Lines and gross sales a left join leaves unmatched, and the lines and sales it adds by
    repeating lines on duplicated master keys.

    Lines are summed per key first, then joined to the per-key master row counts ``k``.
    """
    gsi_type = sum_type(lines.schema["gsi"].dataType)
    per_key = lines.groupBy(q(line_key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"), F.sum("gsi").alias("_gsi"))
    counts = master.groupBy(q(master_key).alias("_mkey")).agg(F.count(F.lit(1)).alias("_k"))
    counts = enrich.broadcast_if_bounded(counts, master.select(master_key))
    joined = per_key.join(counts, per_key["_key"] == counts["_mkey"], "left")
    k = F.coalesce(F.col("_k"), F.lit(0))
    extra = k - 1
    return joined.agg(
        F.lit(label).alias("maestro"),
        F.coalesce(F.sum(F.when(k == 0, F.col("_n"))), F.lit(0)).cast("long").alias("lineas_sin_match"),
        F.sum(F.when(k == 0, F.col("_gsi"))).cast(gsi_type).alias("gsi_sin_match"),
        F.coalesce(F.sum(F.when(k > 1, F.col("_n") * extra)), F.lit(0)).cast("long").alias("lineas_extra"),
        F.coalesce(F.sum(F.when(k > 1, F.col("_gsi") * extra)), F.lit(0)).cast("decimal(38,6)").alias("gsi_extra"),
    )


def join_coverage(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """:func:`audit_join` for each of the three master joins of the reports."""
    lines = scope_sales(star.sales, scope).select("cliente_id", "material_id", "gsi")
    parts = [audit_join(lines, getattr(star, attr), mkey, lkey, label) for label, attr, mkey, lkey in MASTER_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(star: Star) -> DataFrame:
    """Fact keys missing from each master, with their lines, gross sales and latest sale date.

    The fact is rolled up per key before the anti-join, so only one row per key is shuffled.
    """
    gsi_type = sum_type(star.sales.schema["gsi"].dataType)
    parts = []
    for label, attr, mkey, lkey in MASTER_KEYS:
        per_key = star.sales.groupBy(q(lkey).alias("clave")).agg(
            F.count(F.lit(1)).alias("lineas"), F.sum("gsi").cast(gsi_type).alias("gsi"), F.max("fecha_venta").alias("ultima_venta")
        )
        master = getattr(star, attr)
        keys = master.select(q(mkey).alias("_mkey")).distinct()
        keys = enrich.broadcast_if_bounded(keys, master.select(mkey))
        missing = per_key.join(keys, per_key["clave"] == keys["_mkey"], "left_anti")
        parts.append(missing.select(F.lit(label).alias("maestro"), "clave", "lineas", "gsi", "ultima_venta"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_master_conflicts(materials: DataFrame, skus: DataFrame) -> DataFrame:
    """Attributes on which the material and revenue-SKU masters disagree for one product.

    ``solo_formato`` marks disagreements that vanish after trimming and lower-casing.
    """
    pairs = [("marca", "marca", "marca"), ("pack", "pack", "pack"), ("categoria", "estratificacion", "categoria")]
    m = materials.select(F.col("material_id").alias("_mid"), *[q(a).alias(f"_m_{n}") for n, a, _ in pairs])
    s = skus.select(F.col("sku").alias("_sid"), *[q(b).alias(f"_s_{n}") for n, _, b in pairs])
    joined = m.join(s, m["_mid"] == s["_sid"], "inner")
    rows = [
        F.struct(
            F.lit(n).alias("atributo"),
            F.col(f"_m_{n}").alias("valor_material"),
            F.col(f"_s_{n}").alias("valor_sku"),
        )
        for n, _, _ in pairs
    ]
    stacked = joined.select(F.col("_mid").alias("material_id"), _stack(rows))
    conflicts = stacked.where(differs("valor_material", "valor_sku")).distinct()
    fmt = (
        F.col("valor_material").isNotNull()
        & F.col("valor_sku").isNotNull()
        & (F.lower(F.trim(F.col("valor_material"))) == F.lower(F.trim(F.col("valor_sku"))))
    )
    return conflicts.select("*", fmt.alias("solo_formato"))


# ---------------------------------------------------------------------------------------------
# Codes, signs and rules.

# The classification values the business documents; anything else is undocumented.
DOCUMENTED_VALUES = {
    "agrupador": (SALE, CREDIT_NOTE),
    "estratificacion": CATEGORIES,
    "clase_venta": tuple(code for codes in DOCUMENT_CLASSES.values() for code in codes),
    "estado_venta": (),
}


def audit_value_domain(sales: DataFrame, columns: Sequence[str] = ("estado_venta", "agrupador", "clase_venta", "estratificacion")) -> DataFrame:
    """Frequency of each value of the classification columns, and whether it is documented."""
    rows = [F.struct(F.lit(c).alias("columna"), q(c).cast("string").alias("valor")) for c in columns]
    stacked = sales.select(_stack(rows))
    counts = stacked.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("lineas"))
    documented = F.lit(False)
    for c in columns:
        values = DOCUMENTED_VALUES.get(c, ())
        if values:
            documented = documented | ((F.col("columna") == c) & F.col("valor").isin(*values))
    return counts.select("*", F.coalesce(documented, F.lit(False)).alias("documentado"))


def audit_net_revenue(sales: DataFrame, tolerance: float = 0.01, grain: Sequence[str] = ("mes",)) -> DataFrame:
    """Per grain (default the stored month), lines whose stored ``nr`` breaks
    ``nr = gsi + excise + descuento``.

    Stored values are compared as they are, never recomputed or sign-flipped; lines with a
    NULL part are counted apart as not verifiable.
    """
    gap_type = sum_type(sales.schema["nr"].dataType)
    # NULL if the stored value or any part is.
    gap = F.col("nr") - net_revenue()
    unverifiable = gap.isNull()
    return sales.groupBy(*[q(g) for g in grain]).agg(
        F.count(F.lit(1)).alias("lineas"),
        F.count_if(unverifiable).alias("no_verificables"),
        F.count_if(~unverifiable & (F.abs(gap) > F.lit(tolerance))).alias("descuadradas"),
        F.sum(F.when(~unverifiable, gap)).cast(gap_type).alias("brecha"),
    )


def audit_movement_signs(sales: DataFrame) -> DataFrame:
    """Lines whose signs or document type contradict their movement type; a line counts under
    each problem it has. One pass, no shuffle of lines."""
    gsi_type = sum_type(sales.schema["gsi"].dataType)
    agr = F.col("agrupador")
    cf, gsi = F.col("caja_fisica"), F.col("gsi")
    problems = {
        "venta_negativa": (agr == SALE) & ((cf < 0) | (gsi < 0)),
        "nota_credito_positiva": (agr == CREDIT_NOTE) & ((cf > 0) | (gsi > 0)),
        "clase_sin_nota": F.col("clase_venta").isin(*CREDIT_NOTE_CODES) & differs(agr, F.lit(CREDIT_NOTE)),
    }
    aggs = []
    for i, cond in enumerate(problems.values()):
        hit = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(hit).alias(f"_n{i}"), F.sum(F.when(hit, gsi)).cast(gsi_type).alias(f"_g{i}")]
    one = sales.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("problema"), F.col(f"_n{i}").alias("lineas"), F.col(f"_g{i}").alias("gsi"))
        for i, name in enumerate(problems)
    ]
    return one.select(_stack(rows)).where(F.col("lineas") > 0)


def audit_territories(star: Star, scope: Scope = ALL_TERRITORIES) -> DataFrame:
    """Lines and gross sales on which each other territory basis disagrees with the at-sale pair.

    Lines are rolled up once per customer and the three fact pairs, joined to each customer's
    current master pair, and all bases are counted in the same aggregation.
    """
    gsi_type = sum_type(star.sales.schema["gsi"].dataType)
    pairs = [c for b in ("at_sale", "historia", "venta") for c in TERRITORY_BASES[b]]
    rolled = scope_sales(star.sales, scope).groupBy("cliente_id", *pairs).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("gsi").alias("_gsi")
    )
    current = current_customer_rows(star.customers, ["direccion", "gerencia"]).select(
        F.col("cliente_id").alias("_k_cli"),
        F.col("direccion").alias("direccion_actual"),
        F.col("gerencia").alias("gerencia_actual"),
    )
    current = enrich.broadcast_if_bounded(current, star.customers.select("cliente_id"))
    joined = rolled.join(current, rolled["cliente_id"] == current["_k_cli"], "left")
    bases = ("historia", "venta", "current")
    aggs = [F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("_total")]
    for b in bases:
        hit = territory_differs(b)
        aggs += [
            F.coalesce(F.sum(F.when(hit, F.col("_n"))), F.lit(0)).cast("long").alias(f"_n_{b}"),
            F.sum(F.when(hit, F.col("_gsi"))).cast(gsi_type).alias(f"_g_{b}"),
        ]
    rows = [
        F.struct(F.lit(b).alias("basis"), F.col(f"_n_{b}").alias("lineas"), F.col(f"_g_{b}").alias("gsi"), F.col("_total").alias("lineas_total"))
        for b in bases
    ]
    return joined.agg(*aggs).select(_stack(rows))


def audit_month_keys(sales: DataFrame) -> DataFrame:
    """Per stored month: lines, lines whose ``mes`` is not the sale month, and lines whose
    ``anomes`` is NULL or disagrees with ``mes`` read as a number."""
    mes = F.col("mes")
    six_digits = mes.rlike(r"^[0-9]{6}\z")
    anomes_bad = F.col("anomes").isNull() | ~F.coalesce(six_digits, F.lit(False)) | (F.col("anomes") != mes.try_cast("int"))
    return sales.groupBy("mes").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.count_if(differs(mes, month_key("fecha_venta"))).alias("otro_mes"),
        F.count_if(F.coalesce(anomes_bad, F.lit(True))).alias("anomes_distinto"),
    )


def audit_week_numbers(sales: DataFrame) -> DataFrame:
    """Per stored month: lines whose stored ISO week or ISO weekday disagree with the sale date.

    ``semana`` is compared with the ISO-8601 week of ``fecha_venta`` and ``semana_dia`` with
    its weekday (1 = Monday). ``semana_iso_anterior`` counts the mismatches explained by the
    ISO week of the first days of January belonging to the previous year.
    """
    d = F.col("fecha_venta")
    iso_week = F.weekofyear(d)
    iso_day = F.dayofweek(d)
    iso_day = F.when(iso_day == 1, 7).otherwise(iso_day - 1)
    week_bad = differs("semana", iso_week)
    return sales.groupBy("mes").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.count_if(week_bad).alias("semana_distinta"),
        F.count_if(differs("semana_dia", iso_day)).alias("dia_distinto"),
        F.count_if(week_bad & (F.month(d) == 1) & (iso_week >= 52)).alias("semana_iso_anterior"),
    )


# ---------------------------------------------------------------------------------------------
# Loads and freshness.


def audit_freshness(sales: DataFrame, as_of: dt.date | Column, max_lag_days: int = 1, date_column: str = "fecha_venta") -> DataFrame:
    """Latest sale (``date_column``) and load, the days from the latest sale to ``as_of``, and whether
    that lag exceeds ``max_lag_days``. ``as_of`` is always given, never the clock. For several tables
    and columns, see :func:`audit_date_columns`."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of)
    latest = sales.agg(F.max(q(date_column)).alias("ultima_venta"), F.max("fecha_carga").alias("ultima_carga"))
    lag = F.datediff(as_of_col, F.col("ultima_venta"))
    return latest.select("ultima_venta", "ultima_carga", lag.alias("lag_dias"), (lag > max_lag_days).alias("atrasado"))


def audit_date_columns(
    tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]], as_of: dt.date, max_lag_days: int = 1
) -> DataFrame:
    """How old the newest data of each (table, date column) is on ``as_of``, one row per pair.

    Timestamps count as their UTC date. ``ultima_fecha`` is the latest date up to ``as_of``; later ones
    are counted in ``futuras`` and never make a table look fresh. A column without dates is late.
    """
    parts = []
    for name in dict.fromkeys(table for table, _ in columns):
        table = tables[name]
        own = [c for t, c in columns if t == name]
        dates = {c: utc_date(c) if isinstance(table.schema[c].dataType, TimestampType) else q(c) for c in own}
        future = {c: d > F.lit(as_of) for c, d in dates.items()}
        aggs = [a for i, (c, d) in enumerate(dates.items()) for a in (
            F.max(F.when(~future[c], d)).alias(f"_d{i}"), F.count_if(F.coalesce(future[c], F.lit(False))).alias(f"_f{i}")
        )]
        rows = [
            F.struct(F.lit(name).alias("tabla"), F.lit(c).alias("columna"), F.col(f"_d{i}").alias("ultima_fecha"), F.col(f"_f{i}").alias("futuras"))
            for i, c in enumerate(own)
        ]
        parts.append(table.agg(*aggs).select(_stack(rows)))
    latest = reduce(DataFrame.unionByName, parts)
    lag = F.datediff(F.lit(as_of), "ultima_fecha")
    return latest.select("tabla", "columna", "ultima_fecha", lag.alias("lag_dias"), F.coalesce(lag > max_lag_days, F.lit(True)).alias("atrasado"), "futuras")


#: The quantiles that describe a measure's distribution, by column name.
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def measure_distribution(sales: DataFrame, columns: Sequence[str] | None = None, grain: str = "mes", rank_error: float = 0.002) -> DataFrame:
    """Count, extremes and quantiles of each amount column per stored month, in one pass.

    Every quantile is a value that occurs, and its rank is off by ``rank_error`` of the values at most.
    ``columns`` defaults to all decimals with six places. NULLs are ignored; a column without values has
    ``valores`` 0 and NULL elsewhere.
    """
    columns = list(columns or [f.name for f in sales.schema.fields if f.dataType == DecimalType(18, 6)])
    aggs = [a for i, c in enumerate(columns) for a in (
        F.count(q(c)).alias(f"_n{i}"), F.min(q(c)).alias(f"_a{i}"), F.max(q(c)).alias(f"_z{i}"),
        F.percentile_approx(q(c).cast("double"), list(QUANTILES.values()), round(1 / rank_error)).alias(f"_q{i}"),
    )]
    rows = [
        F.struct(
            F.lit(c).alias("columna"), F.col(f"_n{i}").alias("valores"), F.col(f"_a{i}").cast("double").alias("minimo"),
            *[F.col(f"_q{i}")[k].alias(name) for k, name in enumerate(QUANTILES)], F.col(f"_z{i}").cast("double").alias("maximo"),
        )
        for i, c in enumerate(columns)
    ]
    return sales.groupBy(q(grain)).agg(*aggs).select(grain, _stack(rows))


def late_arrival_profile(sales: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per sale month: lines, lines loaded more than ``late_after_days`` days after the sale
    (UTC load date), the greatest delay and the gross sales that arrived late."""
    gsi_type = sum_type(sales.schema["gsi"].dataType)
    delay = F.datediff(utc_date("fecha_carga"), F.col("fecha_venta"))
    late = delay > late_after_days
    return sales.groupBy(month_key("fecha_venta").alias("mes_venta")).agg(
        F.count(F.lit(1)).alias("lineas"),
        F.count_if(late).alias("tardias"),
        F.max(delay).alias("max_dias"),
        F.sum(F.when(late, F.col("gsi"))).cast(gsi_type).alias("gsi_tardio"),
    )


def load_day_summary(sales: DataFrame) -> DataFrame:
    """What each daily load (UTC date of ``fecha_carga``) brought: lines, documents, sale-date
    range and gross sales."""
    return sales.groupBy(utc_date("fecha_carga").alias("dia_carga")).agg(
        F.count(F.lit(1)).alias("lineas"),
        F.count_distinct("numero_documento_venta").alias("documentos"),
        F.min("fecha_venta").alias("primera_venta"),
        F.max("fecha_venta").alias("ultima_venta"),
        F.sum("gsi").alias("gsi"),
    )


def latest_load_date(sales: DataFrame) -> Column:
    """A scalar subquery: the UTC date of the latest load, a data-derived ``as_of``."""
    return sales.select(F.max(utc_date("fecha_carga"))).scalar()


__all__ = [
    "audit_date_columns",
    "audit_freshness",
    "audit_join",
    "audit_key",
    "audit_month_keys",
    "audit_movement_signs",
    "audit_net_revenue",
    "audit_territories",
    "audit_value_domain",
    "audit_week_numbers",
    "customer_snapshot_audit",
    "exact_repeat_lines",
    "join_coverage",
    "late_arrival_profile",
    "latest_load_date",
    "measure_distribution",
    "load_day_summary",
    "orphan_keys",
    "product_master_conflicts",
    "profile_table",
    "profile_table_approx",
]
