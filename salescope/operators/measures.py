"""Aggregations: sums at a grain, grain sizes and the discount and measure breakdowns.

All of them are ``groupBy(...).agg(...)`` with built-in aggregate functions, which Spark plans
as a partial aggregation before the shuffle and a final one after it, so a hot key reaches the
shuffle as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, LongType

from salescope.functions.columns import CORE_MEASURES, null_aware_tuple, q
from salescope.operators.enrich import LINES, WEIGHT

# Amount columns of the fact beyond the seven core measures; none is assumed additive.
EXTENDED_MEASURES = ("porte", "vic", "vlc", "maco", "subtotal", "valor_venta", "valor_neto", "isc", "igv", "total")


def sum_type(dtype: DataType) -> DataType:
    """The type Spark gives a plain ``sum`` of a column of ``dtype``."""
    if isinstance(dtype, DecimalType):
        return DecimalType(min(38, dtype.precision + 10), dtype.scale)
    if isinstance(dtype, (DoubleType, FloatType)):
        return DoubleType()
    return LongType()


def measure_types(df: DataFrame, columns: Iterable[str]) -> dict[str, DataType]:
    """Plain-sum types of fact columns, read before any pre-aggregation widens them."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    return {c: sum_type(fields[c]) for c in columns}


def weighted_sum(column: str, result_type: DataType | None = None, weight: str | None = WEIGHT) -> Column:
    """``sum(column * weight)`` cast back to the plain-sum type; NULLs skipped, all-NULL is NULL."""
    value = q(column) if weight is None else q(column) * F.col(weight)
    total = F.sum(value)
    return total if result_type is None else total.cast(result_type)


def weighted_lines(weight: str | None = WEIGHT) -> Column:
    """Number of (joined) lines represented by weighted, possibly pre-aggregated rows."""
    return F.sum(F.col(LINES) * F.col(weight)) if weight is not None else F.sum(F.col(LINES))


def sum_measures(
    df: DataFrame,
    grain: Sequence[str],
    measures: Mapping[str, str] = CORE_MEASURES,
    types: Mapping[str, DataType] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Group by every grain column and sum each measure (``{output: column}``).

    Pass ``weight`` for rows from :func:`~salescope.operators.enrich.enrich_weighted`; ``types``
    then restores the plain-sum type of each original column.
    """
    types = types or {}
    aggs = [weighted_sum(src, types.get(src), weight).alias(out) for out, src in measures.items()]
    return df.groupBy(*[q(g) for g in grain]).agg(*aggs)


def distinct_grain(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """The distinct grain tuples, NULL counting as a value."""
    return df.select(*[q(g) for g in grain]).distinct()


def count_grain(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """One row, ``total_filas``: how many distinct grain tuples there are (0 when empty).

    ``count(DISTINCT a, b)`` would drop tuples holding a NULL, so the tuples are de-duplicated
    first and then counted.
    """
    return distinct_grain(df, grain).agg(F.count(F.lit(1)).alias("total_filas"))


def approx_distinct(value: Column, lg_k: int = 16) -> Column:
    """HyperLogLog estimate of the distinct values of a column, as a double.

    Each task builds one compact sketch per group and only the sketches are merged, so no
    value is shuffled. ``lg_k`` sets the sketch size: the relative standard error is about
    ``1.04 / 2 ** (lg_k / 2)`` (0.4 % at 16), and small counts are nearly exact.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double"), F.lit(0.0))


def tuple_hash(cols: Sequence[str]) -> Column:
    """A 64-bit hash of a tuple that tells NULLs in different positions apart."""
    return F.xxhash64(null_aware_tuple(cols))


def approx_count_grain(df: DataFrame, grain: Sequence[str], lg_k: int = 16) -> DataFrame:
    """One row, ``total_filas_aprox``: a sketch estimate of the distinct grain tuples, 0 when
    empty. Tuples are hashed to 64 bits first (NULL a value) and sketched map-side."""
    return df.agg(approx_distinct(tuple_hash(grain), lg_k).alias("total_filas_aprox"))


def discount_breakdown(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Total discount beside its channel, promotion and combo parts and the unexplained rest.

    ``RESTO`` sums, over lines with a discount, the discount minus its parts with NULL parts
    taken as 0; discounts are negative and signs are never flipped.
    """
    rest_type = sum_type(df.schema["descuento"].dataType)
    parts = F.coalesce(F.col("descuento_canal"), F.lit(0)) + F.coalesce(F.col("descuento_promocion"), F.lit(0)) + F.coalesce(
        F.col("descuento_combo"), F.lit(0)
    )
    return df.groupBy(*[q(g) for g in grain]).agg(
        F.sum("descuento").alias("DSCTO"),
        F.sum("descuento_canal").alias("CANAL"),
        F.sum("descuento_promocion").alias("PROMO"),
        F.sum("descuento_combo").alias("COMBO"),
        F.sum(F.when(F.col("descuento").isNotNull(), F.col("descuento") - parts)).cast(rest_type).alias("RESTO"),
    )


def extended_measures(df: DataFrame, grain: Sequence[str], measures: Iterable[str] = EXTENDED_MEASURES) -> DataFrame:
    """Sums of the other amount columns the caller names, each under its upper-cased name."""
    return df.groupBy(*[q(g) for g in grain]).agg(*[F.sum(q(m)).alias(m.upper()) for m in measures])


def customer_material_month(sales: DataFrame, measures: Mapping[str, str] = CORE_MEASURES) -> DataFrame:
    """The usual business grain: sums per customer, material and stored ``yyyymm`` month."""
    return sum_measures(sales, ["cliente_id", "material_id", "mes"], measures)
