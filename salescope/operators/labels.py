"""Misspelt classification labels and the documented labels that they most likely mean."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import q
from salescope.operators.audits import DOCUMENTED_VALUES
from salescope.operators.measures import sum_type
from salescope.plans.scope import DEFAULT_TERRITORY

#: Labels that reports select lines by.
REPORT_LABELS = {**{c: DOCUMENTED_VALUES[c] for c in ("agrupador", "estratificacion", "clase_venta")}, "direccion": (DEFAULT_TERRITORY,)}

#: Lower-case Latin letters with accents, and the same letters without.
_ACCENTED = [c for c in map(chr, range(0xDF, 0x250)) if c.islower() and len(unicodedata.normalize("NFD", c)) > 1]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _ACCENTED]


def folded(text: Column) -> Column:
    """Text without outer blanks, case and accents, whether accents are part of a letter or follow it."""
    bare = F.regexp_replace(F.lower(F.trim(text)), r"\p{M}+", "")
    return F.translate(bare, "".join(_ACCENTED), "".join(_PLAIN))


def suggest_labels(sales: DataFrame, labels: Mapping[str, Sequence[str]] = REPORT_LABELS, max_distance: int = 2) -> DataFrame:
    """(columna, valor, etiqueta, distancia, lineas, gsi) of every value that is not exactly a label of its column.

    ``distancia`` counts the characters to insert, delete or replace for the nearest label, both sides
    :func:`folded`. ``etiqueta`` is that label, or NULL if it is further than ``max_distance`` or several
    are as near. NULL values are left out. Lines are summed per value before anything is compared.
    """
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("columna"), q(c).alias("valor")) for c in labels]))
    values = (
        sales.select("gsi", rows.alias("_v")).where(F.col("_v.valor").isNotNull()).groupBy("_v.columna", "_v.valor")
        .agg(F.count("*").alias("lineas"), F.sum("gsi").cast(sum_type(sales.schema["gsi"].dataType)).alias("gsi"))
    )
    spark = sales.sparkSession
    known = spark.createDataFrame([(c, label) for c, ls in labels.items() for label in ls], "_c string, etiqueta string")
    known = known.groupBy("_c").agg(F.collect_list(F.struct("etiqueta", folded(F.col("etiqueta")).alias("_f"))).alias("_labels"))
    compared = values.join(F.broadcast(known), F.col("columna") == F.col("_c")).where(
        ~F.exists("_labels", lambda label: label["etiqueta"] == F.col("valor"))
    ).withColumn("_text", folded(F.col("valor")))
    compared = compared.withColumn(
        "_near", F.transform("_labels", lambda label: F.struct(F.levenshtein(F.col("_text"), label["_f"]).alias("d"), label["etiqueta"].alias("l")))
    ).withColumn("distancia", F.array_min("_near.d"))
    nearest = F.filter("_near", lambda n: n["d"] == F.col("distancia"))
    sure = (F.size(nearest) == 1) & (F.col("distancia") <= max_distance)
    return compared.select("columna", "valor", F.when(sure, nearest[0]["l"]).alias("etiqueta"), "distancia", "lineas", "gsi")
