"""Writing result tables: keyed tables, month-partitioned tables and key upserts.

All writers take the target location as an argument. Upserts need no table format beyond
Parquet: the table is partitioned by a hash bucket of its key and only the buckets the new rows
touch are rewritten, through dynamic partition overwrite.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.functions.columns import q

BUCKET = "_bucket"

#: Shuffled bytes that one writer task takes. Tasks sort their rows by folder, which takes many times as much memory.
WRITER_BYTES = "12m"


@contextmanager
def small_writer_tasks(spark: SparkSession) -> Iterator[None]:
    """Within it, rebalanced rows are dealt to tasks that take about ``WRITER_BYTES`` each."""
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, WRITER_BYTES)
    try:
        yield
    finally:
        spark.conf.set(size, before)


def write_keyed_table(df: DataFrame, table: str, path: str, key: Sequence[str], buckets: int = 64) -> DataFrame:
    """Store ``df`` at ``path`` as the catalog table ``table``, bucketed and sorted by ``key``; returns the table.

    The catalog records the buckets, so a join or a grouping by the key reads the table without
    shuffling it. Choose about as many buckets as tasks that such joins should have.
    """
    (
        df.repartition(buckets, *[q(k) for k in key])
        .write.bucketBy(buckets, *key).sortBy(*key).option("path", path).format("parquet").saveAsTable(table)
    )
    return df.sparkSession.table(table).select(*[q(c) for c in df.columns])


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` with one folder per value of ``column``, replacing only those values.

    Rows are rebalanced by the column, so adaptive execution splits a value too large for one
    writer task.
    """
    with small_writer_tasks(df.sparkSession):
        (
            df.hint("rebalance", column)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(path)
        )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written table with the schema it was written with, columns in that order."""
    return spark.read.schema(schema).parquet(path).select(*[q(f.name) for f in schema.fields])


def _with_bucket(df: DataFrame, key: Sequence[str], buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*[q(k) for k in key]), F.lit(buckets)).cast("int"))


def upsert_by_key(
    spark: SparkSession,
    new: DataFrame,
    path: str,
    key: Sequence[str],
    buckets: int = 64,
    exists: bool = True,
) -> None:
    """Insert or replace rows of the table at ``path`` by ``key``.

    All old rows of a key go, however many it had, so pass the complete new rows of each key.

    Existing rows whose key appears in ``new`` are dropped and the new rows added, bucket by
    bucket; buckets ``new`` does not touch are not rewritten. The merged buckets are checkpointed
    to the shared checkpoint folder before the overwrite, so the write never reads the files it
    replaces. Pass ``exists=False`` to create the table.
    """
    incoming = _with_bucket(new, key, buckets)
    if exists:
        schema = StructType([*new.schema.fields, *incoming.select(BUCKET).schema.fields])
        current = spark.read.schema(schema).parquet(path)
        touched = incoming.select(BUCKET).distinct()
        current = current.join(F.broadcast(touched), BUCKET, "left_semi")
        kept = current.join(incoming.select(*[q(k) for k in key]), [*key], "left_anti")
        merged = kept.unionByName(incoming).checkpoint(eager=True)
    else:
        merged = incoming
    (
        merged.hint("rebalance", BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def read_upserted(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`upsert_by_key` without its bucket column."""
    return read_table(spark, path, schema)
