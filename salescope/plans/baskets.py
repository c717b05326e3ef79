"""Products bought together in one document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.enrich import broadcast_if_bounded
from salescope.operators.filters import scope_sales
from salescope.plans.scope import DEFAULT_SCOPE, Scope


def product_affinity(sales: DataFrame, scope: Scope = DEFAULT_SCOPE.with_(movements="sales")) -> DataFrame:
    """Pairs of products that share a document, and how much more often than chance they do.

    ``lift`` compares the documents that hold both products with the number expected if each were
    bought regardless of the other; above 1 they attract each other. Documents with the same
    products are counted first, so pairs are only formed once per distinct basket.
    """
    baskets = (
        scope_sales(sales, scope)
        .groupBy("numero_documento_venta").agg(F.sort_array(F.collect_set("material_id")).alias("basket"))
        .groupBy("basket").agg(F.count("*").alias("n"))
    )
    single = (
        baskets.select(F.explode("basket").alias("material"), "n")
        .groupBy("material").agg(F.sum("n").alias("documentos"))
    )
    pairs = (
        baskets.select("basket", "n", F.posexplode("basket").alias("i", "material_a"))
        .select("material_a", "n", F.explode(F.slice("basket", F.col("i") + 2, F.size("basket"))).alias("material_b"))
        .groupBy("material_a", "material_b").agg(F.sum("n").alias("documentos"))
    )
    single = broadcast_if_bounded(single)
    of_a = single.select(F.col("material").alias("material_a"), F.col("documentos").alias("documentos_a"))
    of_b = single.select(F.col("material").alias("material_b"), F.col("documentos").alias("documentos_b"))
    together, a, b = (F.col(c).cast("double") for c in ("documentos", "documentos_a", "documentos_b"))
    all_baskets = baskets.agg(F.sum("n")).scalar()
    return (
        pairs.join(of_a, "material_a").join(of_b, "material_b")
        .select(
            "material_a", "material_b", "documentos", "documentos_a", "documentos_b",
            (together * all_baskets / (a * b)).alias("lift"),
        )
    )
