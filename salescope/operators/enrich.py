"""Joining the sales fact to its masters.

The reports use left joins with no month condition, so every master row that shares a key
repeats the sales line: duplicate master keys inflate sums, and unmatched lines keep NULL
attributes. Two ways of joining keep those semantics:

* :func:`enrich_sales` and the ``join_*`` helpers do the joins literally, one output row per
  matching combination. That is the reusable enriched table.
* :func:`enrich_weighted` joins *profiles* instead: each master reduced to its distinct
  attribute tuples per key, with a multiplicity ``_w``. Summing ``measure * _w`` gives exactly the
  sums of the literal join, but the customer master's monthly snapshots no longer multiply the
  fact, and when a profile is too large to broadcast the fact is pre-aggregated first, so a hot
  customer reaches the shuffle as a few partial sums instead of a third of all lines.

A master is broadcast only after a bounded count proves it small (:func:`broadcast_if_bounded`).
Otherwise the weighted joins shuffle pre-aggregated rows, and the literal joins salt the keys that
hold a large share of the lines (:func:`salted_left_join`), so no key lands in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import project_dimensions, q, tuple_differs
from salescope.plans.scope import Star

WEIGHT = "_w"
LINES = "_n"

# Most rows a master projection may have to be broadcast; override per session with the
# ``salescope.broadcastMaxRows`` setting.
BROADCAST_MAX_ROWS = 1_000_000

# Report names of master attributes, mapped to the master columns they come from.
SKU_REPORT_FIELDS = {
    "marca": "marca",
    "marca_gpa": "marca_gpa",
    "pack": "pack",
    "Agrupador (Sku)": "agrupador_sku",
    "Agrupador (Tipo 2.0)": "agrupador_tipo_2_0",
    "premium": "kpi_premium",
    "multipack": "ms_ss",
}
MATERIAL_REPORT_FIELDS = {"nombre_sku": "nombre"}
CUSTOMER_REPORT_FIELDS = {"centro": "centro", "UN_META": "unidad_negocio_revenue_volumen_meta"}

# Columns of the enriched line table and the master each attribute comes from.
ENRICHED_FACT_COLUMNS = (
    "numero_documento_venta",
    "posicion_venta",
    "cliente_id",
    "material_id",
    "fecha_venta",
    "mes",
    "direccion",
    "gerencia",
    "agrupador",
    "estratificacion",
)
ENRICHED_MEASURES = ("hl", "caja_fisica", "caja_equivalente", "gsi", "excise", "descuento", "nr")
ENRICHED_CUSTOMER_FIELDS = {"cliente_mes": "mes", "centro": "centro", "gerencia_actual": "gerencia"}
ENRICHED_MATERIAL_FIELDS = {"nombre_sku": "nombre"}
ENRICHED_SKU_FIELDS = {"marca": "marca", "pack": "pack", "premium": "kpi_premium", "multipack": "ms_ss"}

# The order in which the current customer row is chosen: greatest snapshot month, then these.
CURRENT_ROW_ORDER = ("mes", "centro", "unidad_negocio_revenue_volumen_meta", "gerencia", "direccion")


def broadcast_max_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("salescope.broadcastMaxRows", None)
    return BROADCAST_MAX_ROWS if value is None else int(value)


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; a parallel count of its key column."""
    return df.count() <= max_rows


def are_bounded(dfs: Sequence[DataFrame], max_rows: int) -> list[bool]:
    """:func:`is_bounded` for several DataFrames in one Spark job."""
    if not dfs:
        return []
    tagged = [df.select(F.lit(i).alias("_i")) for i, df in enumerate(dfs)]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionAll(t)
    counts = {r["_i"]: r["count"] for r in union.groupBy("_i").count().collect()}
    return [counts.get(i, 0) <= max_rows for i in range(len(dfs))]


def broadcast_if_bounded(df: DataFrame, bound_by: DataFrame | None = None, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it small.

    ``bound_by`` is a DataFrame with at least as many rows as ``df`` (the master a projection or
    aggregate was taken from); counting it is a plain scan with no shuffle.
    """
    limit = broadcast_max_rows(df) if max_rows is None else max_rows
    return F.broadcast(df) if is_bounded(df if bound_by is None else bound_by, limit) else df


# ---------------------------------------------------------------------------------------------
# Literal joins: one row per matching master row.


def _prefixed(master: DataFrame, key: str, alias_key: str, fields: Mapping[str, str]) -> DataFrame:
    return master.select(q(key).alias(alias_key), *project_dimensions(fields))


# A key carrying more than this share of the lines is spread over several join tasks.
HOT_KEY_SHARE = 0.001


def hot_keys(lines: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> DataFrame:
    """(_hot, _parts): keys holding more than ``share`` of the lines, and by how many times.

    Lines are counted exactly with a map-side combine. At most ``1 / share`` keys can pass, so the
    result is small enough to broadcast whatever the size of the fact. The total is summed from the
    per-key counts, so the lines are scanned once for both.
    """
    counts = lines.groupBy(q(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_n"))
    limit = counts.agg(F.sum("_n")).scalar() * F.lit(share)
    return counts.where(F.col("_n") > limit).select("_hot", F.ceil(F.col("_n") / limit).cast("int").alias("_parts"))


def salted_left_join(
    lines: DataFrame,
    side: DataFrame,
    line_key: str,
    side_key: str,
    share: float = HOT_KEY_SHARE,
    also_on: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Left join on ``line_key = side_key`` (and the ``also_on`` pairs) in which no task gets much
    more than ``share`` of the lines for one key.

    A line of a hot key gets a salt from a hash of its own values (deterministic, so a retried
    task assigns the same salt). The key has as many salts as its lines need tasks, and its master
    rows are repeated once per salt; all other keys use salt 0. Each line still meets every matching
    master row exactly once. The side's key columns are dropped from the result.
    """
    hot = F.broadcast(hot_keys(lines, line_key, share))
    flagged = lines.join(hot, lines[line_key] == hot["_hot"], "left")
    salt = F.pmod(F.xxhash64(*[q(c) for c in lines.columns]), F.coalesce("_parts", F.lit(1)))
    salted = flagged.withColumn("_salt", salt.cast("int")).drop("_hot", "_parts")
    side_flagged = side.join(hot, side[side_key] == hot["_hot"], "left")
    salts = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    side_salted = side_flagged.select(*[q(c) for c in side.columns], F.explode(salts).alias("_side_salt"))
    cond = (salted[line_key] == side_salted[side_key]) & (salted["_salt"] == side_salted["_side_salt"])
    for left, right in also_on:
        cond = cond & (salted[left] == side_salted[right])
    dropped = [side_key, *[right for _, right in also_on], "_salt", "_side_salt"]
    return salted.join(side_salted, cond, "left").drop(*dropped)


def join_keyed_table(
    lines: DataFrame, table: DataFrame, line_key: str, table_key: str, columns: Mapping[str, str], share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Left join with a catalog table that is bucketed by ``table_key``, which holds each key once.

    Only the lines are shuffled, to the table's buckets. Lines of hot keys and of no key would crowd
    into single buckets, so they are joined apart: at most ``1 / share`` rows of the table are
    broadcast to them, and they stay where they are.
    """
    side = _prefixed(table, table_key, "_k_table", columns)
    hot = F.broadcast(hot_keys(lines, line_key, share).select("_hot"))
    flagged = lines.join(hot, lines[line_key] == hot["_hot"], "left")
    apart = F.col("_hot").isNotNull() | q(line_key).isNull()
    hot_side = F.broadcast(side.join(hot, side["_k_table"] == hot["_hot"], "left_semi"))
    parts = [(flagged.where(~apart), side), (flagged.where(apart), hot_side)]
    joined = [part.drop("_hot").join(rows, q(line_key) == F.col("_k_table"), "left").drop("_k_table") for part, rows in parts]
    return joined[0].unionByName(joined[1])


def _left_join(lines: DataFrame, side: DataFrame, line_key: str, side_key: str) -> DataFrame:
    if is_bounded(side.select(side_key), broadcast_max_rows(side)):
        return lines.join(F.broadcast(side), lines[line_key] == side[side_key], "left").drop(side_key)
    return salted_left_join(lines, side, line_key, side_key)


def join_material(sales: DataFrame, materials: DataFrame, columns: Mapping[str, str] = MATERIAL_REPORT_FIELDS) -> DataFrame:
    """Add material attributes (``{output name: master column}``); unmatched lines stay."""
    return _left_join(sales, _prefixed(materials, "material_id", "_k_mat", columns), "material_id", "_k_mat")


def join_customer(sales: DataFrame, customers: DataFrame, columns: Mapping[str, str] = CUSTOMER_REPORT_FIELDS) -> DataFrame:
    """Add customer attributes with no month condition: every snapshot row repeats the line."""
    return _left_join(sales, _prefixed(customers, "cliente_id", "_k_cli", columns), "cliente_id", "_k_cli")


def join_sku(sales: DataFrame, skus: DataFrame, columns: Mapping[str, str] = SKU_REPORT_FIELDS) -> DataFrame:
    """Add revenue-SKU attributes; the master's key is ``sku``, equal to ``material_id``."""
    return _left_join(sales, _prefixed(skus, "sku", "_k_sku", columns), "material_id", "_k_sku")


def enrich_sales(star: Star, lines: DataFrame) -> DataFrame:
    """Scoped lines joined literally to the three masters: the enriched line table."""
    fact = lines.select(*ENRICHED_FACT_COLUMNS, *ENRICHED_MEASURES)
    fact = join_material(fact, star.materials, ENRICHED_MATERIAL_FIELDS)
    fact = join_customer(fact, star.customers, ENRICHED_CUSTOMER_FIELDS)
    fact = join_sku(fact, star.skus, ENRICHED_SKU_FIELDS)
    return fact.select(
        *ENRICHED_FACT_COLUMNS,
        *ENRICHED_MEASURES,
        "cliente_mes",
        "centro",
        "gerencia_actual",
        "nombre_sku",
        "marca",
        "pack",
        "premium",
        "multipack",
    )


# ---------------------------------------------------------------------------------------------
# Weighted joins: distinct attribute tuples per key, with their multiplicity.


def master_profile(master: DataFrame, key: str, fields: Mapping[str, str], alias_key: str) -> DataFrame:
    """Distinct ``(key, attributes)`` tuples of a master with ``_pw`` = rows carrying each.

    With no fields this is the number of master rows per key.
    """
    projected = _prefixed(master, key, alias_key, fields)
    return projected.groupBy(alias_key, *[q(f) for f in fields]).agg(F.count(F.lit(1)).alias("_pw"))


def attach_profile(lines: DataFrame, profile: DataFrame, line_key: str, alias_key: str) -> DataFrame:
    """Left-join a profile and multiply the running weight by its multiplicity (1 if unmatched)."""
    joined = lines.join(profile, lines[line_key] == profile[alias_key], "left").drop(alias_key)
    return joined.withColumn(WEIGHT, F.col(WEIGHT) * F.coalesce(F.col("_pw"), F.lit(1))).drop("_pw")


def enrich_weighted(
    lines: DataFrame,
    star: Star,
    keep: Sequence[str | tuple[str, object]],
    measures: Iterable[str] = (),
    customer_fields: Mapping[str, str] | None = None,
    material_fields: Mapping[str, str] | None = None,
    sku_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Lines joined to master profiles; sums of ``measure * _w`` equal those of the literal join.

    ``keep`` names the fact columns (or ``(name, Column)`` pairs) the caller groups by later.
    A ``None`` field map leaves that master out: it must then not change the result, as with
    grain sizing, where a left join can add rows but never remove the line. An empty map keeps
    only the master's multiplicity, as the sums of a report must.

    The result has the kept columns, the attributes, one column per measure (the line value or
    a partial sum), ``_n`` lines and ``_w`` weight. Totals are ``sum(m * _w)`` and
    ``sum(_n * _w)``.
    """
    measures = list(measures)
    keep_cols = [q(k) if isinstance(k, str) else k[1].alias(k[0]) for k in keep]
    keep_names = [k if isinstance(k, str) else k[0] for k in keep]
    profiles = []
    sizes = []
    for master, key, fields, line_key, alias_key in (
        (star.customers, "cliente_id", customer_fields, "cliente_id", "_k_cli"),
        (star.materials, "material_id", material_fields, "material_id", "_k_mat"),
        (star.skus, "sku", sku_fields, "material_id", "_k_sku"),
    ):
        if fields is not None:
            profiles.append((master_profile(master, key, fields, alias_key), line_key, alias_key))
            sizes.append(master.select(key))

    join_keys = sorted({line_key for _, line_key, _ in profiles} - set(keep_names))
    base = lines.select(*keep_cols, *[q(k) for k in join_keys], *[q(m) for m in measures])

    # A profile has no more rows than its master, so the master's row count bounds it.
    limit = broadcast_max_rows(lines)
    bounded = are_bounded(sizes, limit)
    if all(bounded):
        # Every profile is broadcast: the fact is streamed once through hash joins and the
        # caller's aggregation does the map-side combine.
        enriched = base.withColumn(LINES, F.lit(1).cast("long"))
    else:
        # Pre-aggregate to the grain plus the join keys so the shuffle joins move partial sums.
        group = [q(n) for n in keep_names] + [q(k) for k in join_keys]
        enriched = base.groupBy(*group).agg(
            *[F.sum(q(m)).alias(m) for m in measures], F.count(F.lit(1)).alias(LINES)
        )
    enriched = enriched.withColumn(WEIGHT, F.lit(1).cast("long"))
    for (profile, line_key, alias_key), small in zip(profiles, bounded, strict=True):
        enriched = attach_profile(enriched, F.broadcast(profile) if small else profile, line_key, alias_key)
    return enriched.drop(*[k for k in join_keys if k not in keep_names])


# ---------------------------------------------------------------------------------------------
# Customer snapshots.


def _greatest_row(customers: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    order = [c for c in CURRENT_ROW_ORDER if c not in group]
    rest = [c for c in columns if c not in order and c not in group]
    best = F.max(F.struct(*[q(c) for c in order + rest])).alias("_best")
    picked = customers.groupBy(*[q(g) for g in group]).agg(best)
    return picked.select(*[q(g) for g in group], *[F.col("_best").getField(c).alias(c) for c in columns if c not in group])


def current_customer_rows(customers: DataFrame, columns: Sequence[str] = ("mes", "direccion", "gerencia", "centro", "unidad_negocio_revenue_volumen_meta")) -> DataFrame:
    """One row per customer: its latest snapshot month, ties broken by the greatest
    (centro, business unit, gerencia, direccion), NULL lowest, then by the other columns.

    A grouped ``max`` over a struct, so it is a partial + final aggregation with no sort and no
    per-customer collection.
    """
    return _greatest_row(customers, ["cliente_id"], list(columns))


def dedup_customer_snapshots(customers: DataFrame, columns: Sequence[str] = ("direccion", "gerencia", "centro", "unidad_negocio_revenue_volumen_meta")) -> DataFrame:
    """One row per (mes, cliente_id), chosen like the current row within that month."""
    return _greatest_row(customers, ["mes", "cliente_id"], list(columns))


def join_customer_snapshot(
    sales: DataFrame,
    customers: DataFrame,
    mode: str = "same_month",
    columns: Mapping[str, str] = CUSTOMER_REPORT_FIELDS,
) -> DataFrame:
    """Join customer attributes without repeating sales lines.

    ``"same_month"`` takes the snapshot of the line's stored month, ``"latest"`` the customer's
    current row, and a ``yyyymm`` string that month's snapshot. Customers without such a
    snapshot get NULL attributes.
    """
    needed = sorted(set(columns.values()))
    if mode == "latest":
        side = current_customer_rows(customers, needed)
        keys = [("cliente_id", "cliente_id")]
    else:
        side = dedup_customer_snapshots(customers, needed)
        if mode == "same_month":
            keys = [("cliente_id", "cliente_id"), ("mes", "mes")]
        else:
            side = side.where(F.col("mes") == F.lit(mode)).drop("mes")
            keys = [("cliente_id", "cliente_id")]
    renamed = side.select(
        *[q(k).alias(f"_k_{k}") for _, k in keys], *[q(src).alias(out) for out, src in columns.items()]
    )
    pairs = [(left, f"_k_{right}") for left, right in keys]
    if is_bounded(customers.select("cliente_id"), broadcast_max_rows(sales)):
        cond = None
        for left, right in pairs:
            c = sales[left] == renamed[right]
            cond = c if cond is None else cond & c
        return sales.join(F.broadcast(renamed), cond, "left").drop(*[right for _, right in pairs])
    (first_left, first_right), *rest = pairs
    return salted_left_join(sales, renamed, first_left, first_right, also_on=rest)


# ---------------------------------------------------------------------------------------------
# Territory attribution.

TERRITORY_BASES = {
    "at_sale": ("direccion", "gerencia"),
    "historia": ("direccion_historia", "gerencia_historia"),
    "venta": ("direccion_venta", "gerencia_venta"),
    "current": ("direccion_actual", "gerencia_actual"),
}


def attribute_territory(lines: DataFrame, customers: DataFrame | None, basis: str = "at_sale") -> DataFrame:
    """Replace ``direccion``/``gerencia`` with the pair of the chosen basis.

    ``"current"`` takes the pair from each customer's current master row (NULL without one).
    """
    if basis not in TERRITORY_BASES:
        raise ValueError(f"basis must be one of {tuple(TERRITORY_BASES)}")
    if basis == "current":
        if customers is None:
            raise ValueError("the current basis needs the customer master")
        lines = with_current_territory(lines, customers)
    d, g = TERRITORY_BASES[basis]
    return lines.withColumn("_d", q(d)).withColumn("_g", q(g)).drop("direccion", "gerencia").withColumnRenamed(
        "_d", "direccion"
    ).withColumnRenamed("_g", "gerencia")


def with_current_territory(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``direccion_actual`` and ``gerencia_actual`` from each customer's current row."""
    current = current_customer_rows(customers, ["direccion", "gerencia"]).select(
        F.col("cliente_id").alias("_k_cur"),
        F.col("direccion").alias("direccion_actual"),
        F.col("gerencia").alias("gerencia_actual"),
    )
    if is_bounded(customers.select("cliente_id"), broadcast_max_rows(lines)):
        return lines.join(F.broadcast(current), lines["cliente_id"] == current["_k_cur"], "left").drop("_k_cur")
    return salted_left_join(lines, current, "cliente_id", "_k_cur")


def territory_differs(basis: str) -> Column:
    """NULL-safe test that a basis pair differs from the at-sale pair."""
    return tuple_differs(["direccion", "gerencia"], list(TERRITORY_BASES[basis]))
