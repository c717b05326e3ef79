"""Column expressions shared by the reports and audits.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so that it stays
inside whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven core measures of the sales fact and the report names of their sums.
CORE_MEASURES: dict[str, str] = {
    "HL": "hl",
    "CF": "caja_fisica",
    "CE": "caja_equivalente",
    "GSI": "gsi",
    "EXCISE": "excise",
    "DSCTO": "descuento",
    "NR": "nr",
}

# Precision of a summed fact measure: a decimal(18,6) sum widens to decimal(28,6).
SUM_TYPE = "decimal(28,6)"

MICROS_PER_DAY = 86_400_000_000


def q(name: str) -> Column:
    """Reference a column by its stored name, even when it holds dots, spaces or brackets.

    ``Agrupador (Tipo 2.0)`` would otherwise be parsed as a struct field access.
    """
    return F.col("`" + name.replace("`", "``") + "`")


def month_key(date: str | Column = "fecha_venta") -> Column:
    """The ``yyyymm`` month key of a date (upper-case ``MM``: lower-case would be minutes)."""
    return F.date_format(_c(date), "yyyyMM")


def calendar_parts(date: str | Column = "fecha_venta", level: str = "month") -> list[Column]:
    """Zero-padded ``ano`` and ``mes`` of a date; ``level="day"`` adds ``dia``.

    The output ``mes`` is the two-digit month, not the fact's stored ``yyyymm`` key, so it must
    always travel with ``ano``.
    """
    d = _c(date)
    parts = [F.date_format(d, "yyyy").alias("ano"), F.date_format(d, "MM").alias("mes")]
    if level == "day":
        parts.append(F.date_format(d, "dd").alias("dia"))
    elif level != "month":
        raise ValueError(f"level must be 'month' or 'day', not {level!r}")
    return parts


def net_revenue() -> Column:
    """Net revenue as the observed rule states it: gross + excise + discount.

    Discounts and excise are stored negative, so the parts are added; NULL if any part is NULL.
    """
    return F.col("gsi") + F.col("excise") + F.col("descuento")


def per_case(amount: str | Column, cases: str | Column) -> Column:
    """A per-case ratio of two sums as a double; NULL when the cases are 0 or either is NULL."""
    return F.try_divide(_c(amount).cast("double"), _c(cases).cast("double"))


def base_price_per_case(gsi: str = "GSI", cases: str = "CF") -> Column:
    """``PTR_Base``: summed gross sales over summed physical cases."""
    return per_case(gsi, cases).alias("PTR_Base")


def discount_per_case(discount: str = "DSCTO", cases: str = "CF") -> Column:
    """``Dscto_CF``: summed (negative) discount over summed physical cases."""
    return per_case(discount, cases).alias("Dscto_CF")


def final_price_per_case(gsi: str = "GSI", discount: str = "DSCTO", cases: str = "CF") -> Column:
    """``PTR_Final``: the base price plus the discount per case, two quotients added."""
    return (per_case(gsi, cases) + per_case(discount, cases)).alias("PTR_Final")


def project_dimensions(dimensions: Mapping[str, str | Column]) -> list[Column]:
    """Report dimensions as ``select`` arguments: ``{output name: stored name or Column}``.

    Stored names are quoted, so names with dots, spaces or brackets work as they are.
    """
    return [(q(src) if isinstance(src, str) else src).alias(out) for out, src in dimensions.items()]


def price_columns(gsi: str = "GSI", discount: str = "DSCTO", cases: str = "CF") -> list[Column]:
    """``PTR_Base``, ``Dscto_CF`` and ``PTR_Final`` from summed measures.

    Prices are ratios of sums, never averages of line prices; the final price is the two
    quotients added, and excise is not part of it.
    """
    return [
        base_price_per_case(gsi, cases),
        discount_per_case(discount, cases),
        final_price_per_case(gsi, discount, cases),
    ]


# SAP document type codes (clase_venta) and the document class each one belongs to.
DOCUMENT_CLASSES: dict[str, tuple[str, ...]] = {
    "presale": ("ZPP1",),
    "sales_order": ("ZPP3",),
    "gift": ("ZPO1", "ZPO3"),
    "presale_exchange": ("ZPO6",),
    "sale_exchange": ("ZPO7",),
    "office_order": ("ZPPV", "ZPOB"),
    "edi": ("ZPP5",),
    "credit_note": ("ZPD1", "ZPD3", "ZPD5", "ZPD6", "BKNC", "ZPDF", "ZPDB"),
}

CREDIT_NOTE_CODES = DOCUMENT_CLASSES["credit_note"]


def document_class(code: str | Column = "clase_venta") -> Column:
    """Document class of an SAP document type; codes match exactly, anything else is unknown."""
    c = _c(code)
    expr = None
    for label, codes in DOCUMENT_CLASSES.items():
        cond = c.isin(*codes)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("unknown")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def differs(a: str | Column, b: str | Column) -> Column:
    """True when two values differ, NULL equal to NULL and unequal to any value."""
    return ~_c(a).eqNullSafe(_c(b))


def tuple_differs(left: Iterable[str | Column], right: Iterable[str | Column]) -> Column:
    """True when two column tuples differ position by position, NULL-safe."""
    conds = [differs(a, b) for a, b in zip(left, right, strict=True)]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def null_aware_tuple(cols: Iterable[str | Column]) -> Column:
    """A struct that tells tuples apart even when they hold NULLs in different positions.

    Hashes skip NULL fields, so ``(NULL, 'a')`` and ``('a', NULL)`` would collide; pairing each
    value with its NULL flag keeps them apart for hash-based sketches.
    """
    fields = []
    for i, c in enumerate(cols):
        col = _c(c)
        fields += [col.alias(f"v{i}"), col.isNull().alias(f"n{i}")]
    return F.struct(*fields)


def _c(c: str | Column) -> Column:
    return q(c) if isinstance(c, str) else c
