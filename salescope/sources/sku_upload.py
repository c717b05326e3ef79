"""The hand-kept revenue SKU master, as uploaded from a file.

The upload arrives as text with the business's own header names. Rows whose ``sku`` cannot be
used are set aside with a reason, the rest become a typed master, and the new upload can be
compared with the current master before it replaces it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.columns import q

# A usable SKU: one to eighteen ASCII digits once the surrounding blanks are removed, so that it
# always fits a bigint. Leading zeros are allowed.
SKU_PATTERN = r"^[0-9]{1,18}\z"
KEY_COLUMNS = ("numero_fila", "sku")


def read_sku_upload(spark: SparkSession, path: str, format: str = "csv") -> DataFrame:
    """Read an upload file with its header names intact and every value as text.

    CSV headers are taken as they are (spaces, dots and brackets kept) and no type is inferred,
    so padded or malformed keys reach validation unchanged.
    """
    if format == "csv":
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("enforceSchema", False)
            .option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    return spark.read.format(format).load(path)


def attribute_columns(upload: DataFrame) -> list[str]:
    """The classification columns of an upload: everything but the line number and the key."""
    return [c for c in upload.columns if c not in KEY_COLUMNS]


def _trimmed() -> "F.Column":
    return F.trim(F.col("sku"))


def sku_upload_rejects(upload: DataFrame) -> DataFrame:
    """Upload rows whose ``sku`` cannot be used: ``blank_sku`` when NULL or empty after trimming,
    ``non_numeric_sku`` otherwise (signs, letters, inner blanks, exponents)."""
    t = _trimmed()
    bad = F.col("sku").isNull() | ~t.rlike(SKU_PATTERN)
    reason = F.when(F.col("sku").isNull() | (t == ""), "blank_sku").otherwise("non_numeric_sku")
    return upload.where(bad).select("numero_fila", F.col("sku").alias("sku_raw"), reason.alias("reason"))


def load_sku_upload(upload: DataFrame) -> DataFrame:
    """The valid upload rows as a typed master: ``sku`` as bigint, every other column copied
    untrimmed under its own name. Repeated SKUs are kept, as the file holds them."""
    t = _trimmed()
    valid = upload.where(F.col("sku").isNotNull() & t.rlike(SKU_PATTERN))
    return valid.select("numero_fila", t.cast("bigint").alias("sku"), *[q(c) for c in attribute_columns(upload)])


def sku_upload_diff(upload: DataFrame, master: DataFrame, attributes: Sequence[str] | None = None) -> DataFrame:
    """Compare a typed upload with the current master, SKU by SKU.

    Each side is reduced to its distinct attribute tuples per SKU (text compared exactly, NULL
    equal to NULL) and the two are matched with a full outer join on the whole tuple. A SKU is
    ``added`` or ``removed`` when only one side has it, ``changed`` when a tuple is unmatched,
    else ``same``. ``n_upload`` and ``n_master`` count its rows on each side.
    """
    attrs = list(attributes or [c for c in master.columns if c != "sku"])
    cols = ["sku", *attrs]

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(*[q(c) for c in cols]).agg(F.count(F.lit(1)).alias(f"_n_{tag}")).select(
            *[q(c).alias(f"_{tag}_{i}") for i, c in enumerate(cols)], f"_n_{tag}"
        )

    u = side(upload, "u")
    m = side(master, "m")
    cond = reduce(lambda a, b: a & b, [u[f"_u_{i}"].eqNullSafe(m[f"_m_{i}"]) for i in range(len(cols))])
    matched = u.join(m, cond, "full_outer")
    in_u = F.col("_n_u").isNotNull()
    in_m = F.col("_n_m").isNotNull()
    per_sku = matched.groupBy(F.coalesce(F.col("_u_0"), F.col("_m_0")).alias("sku")).agg(
        F.bool_or(in_u).alias("_has_u"),
        F.bool_or(in_m).alias("_has_m"),
        F.bool_or(in_u != in_m).alias("_unmatched"),
        F.coalesce(F.sum("_n_u"), F.lit(0)).cast("long").alias("n_upload"),
        F.coalesce(F.sum("_n_m"), F.lit(0)).cast("long").alias("n_master"),
    )
    status = (
        F.when(~F.col("_has_m"), "added")
        .when(~F.col("_has_u"), "removed")
        .when(F.col("_unmatched"), "changed")
        .otherwise("same")
    )
    return per_sku.select("sku", status.alias("status"), "n_upload", "n_master")
