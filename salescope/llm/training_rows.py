"""Choice of labelled rows for training and for held-out evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(id_column: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its identifier as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    target: str,
    *,
    folds: int,
    held_out_fold: int,
    max_rows: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled rows outside the held-out fold.

    The rows are those with the smallest identifier hashes, so the choice does not depend on the
    order or partitioning of the tables. At most ``max_rows`` labels are broadcast; the documents
    are not shuffled. Rows whose label or identifier is NULL are left out.
    """
    chosen = (
        labels.select(F.col(id_column).alias("_id"), F.col(target).cast("int").alias("label"))
        .where(F.col("label").isNotNull() & F.col("_id").isNotNull() & (fold_of("_id", folds) != held_out_fold))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_rows)
    )
    texts = documents.select(
        F.col(id_column).alias("_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    return texts.join(F.broadcast(chosen), "_id").select("text", "label")
