"""Ingest the fact's daily loads as a stream into month folders, exactly once.

The file sink records every committed micro-batch in its metadata log next to the data, and the
source records the files each batch read in the checkpoint. After a stop or a failure the query
resumes from the checkpoint: a batch is either fully committed or redone, never half-counted.
Readers of the sink folder go through the metadata log, so they never see a partial batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salescope.functions.columns import q


def start_fact_ingest(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    month_column: str = "mes",
) -> StreamingQuery:
    """Start appending the load files arriving in ``landing`` to ``target``, one folder per
    stored month.

    ``available_now`` processes what has arrived, in batches of ``files_per_batch`` files, and
    stops; otherwise the query keeps polling. Rows are written as they arrive: repeats stay
    repeated, nothing is trimmed or recomputed.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(month_column)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def read_ingested(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The committed rows of an ingest sink, with the source schema (``mes`` stays text)."""
    return spark.read.schema(schema).parquet(target).select(*[q(f.name) for f in schema.fields])
