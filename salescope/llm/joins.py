"""Joins of documents with small tables of findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import checkpoint_root, run_folder


def stored(rows: DataFrame, name: str, *, max_broadcast_rows: int = 500_000) -> DataFrame:
    """``rows`` written to the shared folder and read again, marked for broadcast if they are few.

    A join with few rows then leaves the texts where they are; with more rows it shuffles both
    sides. The result is the same. The count comes from the written table, not from a second run.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, name)
    rows.write.parquet(folder)
    found = spark.read.schema(rows.schema).parquet(folder)
    return F.broadcast(found) if found.count() <= max_broadcast_rows else found


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the shared checkpoint folder, so that a lost executor costs no earlier step."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(rows.sparkSession))
    return rows.checkpoint()
