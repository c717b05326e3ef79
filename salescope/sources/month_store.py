"""Tables stored by month, whose months are replaced all at once or not at all.

Every load writes its rows to new folders, one per value of ``mes``, and never touches older ones::

    <path>/lines/carga=<load>/mes=<month>/*.parquet
    <path>/months/*.parquet

``months`` says which load holds each month now. A load adds a single file to it when all its rows are
written, and Spark moves that file into place in one step. Until then readers see the old months, and a
load that stops half-way leaves nothing but folders that nobody reads.

``months`` also holds, for each month, the days on which its lines were sold, so that a sales period
opens only the folders with lines of that period, however late or wrongly they were filed. And it
holds a fingerprint of the rows that doesn't depend on their order, which tells whether a new load
changed a month.

Loads of the same month must not run at the same time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salescope.functions.columns import null_aware_tuple, q
from salescope.sources.sinks import small_writer_tasks

MONTH = "mes"
LOAD = "carga"
INDEX_SCHEMA = "mes string, carga string, lineas long, dias array<date>, huella decimal(38,0), origen decimal(38,0), esquema string"

# Folder names can't tell NULL from an empty text, so values that would be misread are marked.
_MARK = "~"


def _folder_name(month: Column) -> Column:
    plain = (month != "") & ~month.startswith(_MARK) & ~month.startswith("__")
    return F.when(month.isNull(), _MARK).when(plain, month).otherwise(F.concat(F.lit(2 * _MARK), month))


def _folder_month(name: Column) -> Column:
    marked = F.when(name != _MARK, F.substring(name, 3, 1_000_000))
    return F.when(name.startswith(_MARK), marked).otherwise(name)


def fingerprint(columns: Iterable[str]) -> Column:
    """An aggregate that is equal for equal rows in any order, each counted as often as it occurs."""
    return F.sum(F.xxhash64(null_aware_tuple(columns)).cast("decimal(38,0)")).cast("decimal(38,0)")


def write_months(rows: DataFrame, path: str, *, sources: DataFrame | None = None, sold_on: str = "fecha_venta") -> None:
    """Store ``rows`` by ``mes``, replacing the months that they hold and no others.

    For rows that were derived from another stored table, ``sources`` holds (mes, huella) of the months
    they were derived from. The fingerprints are kept, and such months without rows become empty.
    ``sold_on`` is the date column that sales periods are read by; tables may lack it.
    """
    spark = rows.sparkSession
    load = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    folder = f"{path}/lines/{LOAD}={load}"
    # A month too large for one task is split over several.
    with small_writer_tasks(spark):
        rows.withColumn(MONTH, _folder_name(F.col(MONTH))).hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(folder)

    schema = rows.schema
    days = F.sort_array(F.collect_set(sold_on)) if sold_on in rows.columns else F.array().cast("array<date>")
    found = _with_months(spark.read.schema(schema).parquet(folder), schema)
    index = found.groupBy(MONTH).agg(F.count("*").alias("lineas"), days.alias("dias"), fingerprint(schema.names).alias("huella"))
    if sources is None:
        index = index.withColumn("origen", F.lit(None))
    else:
        origin = sources.select(F.col(MONTH).alias("_m"), F.col("huella").alias("origen"))
        index = origin.join(index, F.col("_m").eqNullSafe(F.col(MONTH)), "left").select(
            F.col("_m").alias(MONTH), F.coalesce("lineas", F.lit(0)).alias("lineas"), "dias", "huella", "origen"
        )
    entries = index.select(MONTH, F.lit(load).alias(LOAD), "lineas", "dias", "huella", F.col("origen").cast("decimal(38,0)"), F.lit(schema.json()).alias("esquema"))
    entries.coalesce(1).write.mode("append").parquet(f"{path}/months")


def stored_months(spark: SparkSession, path: str) -> DataFrame:
    """One row per month that was ever stored, none before the first load: the load that holds the month
    now, its number of rows, sale days and fingerprint, and that of the rows it was derived from."""
    try:
        entries = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/months")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        entries = spark.createDataFrame([], INDEX_SCHEMA)
    now = F.max_by(F.struct(*[c for c in entries.columns if c != MONTH]), LOAD)
    return entries.groupBy(MONTH).agg(now.alias("_now")).select(MONTH, "_now.*")


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with their own columns and types. A filter on ``mes`` opens only its folders."""
    return _lines(spark, path, stored_months(spark, path).collect())


def read_period(spark: SparkSession, path: str, start: dt.date, end: dt.date, sold_on: str = "fecha_venta") -> DataFrame:
    """The stored rows sold from ``start`` to ``end``, both included, whatever month they are filed under.

    Only the folders of months with such rows are opened.
    """
    months = stored_months(spark, path).withColumn(
        "lineas", F.when(F.exists("dias", lambda d: d.between(F.lit(start), F.lit(end))), F.col("lineas")).otherwise(0)
    )
    return _lines(spark, path, months.collect()).where(q(sold_on).between(F.lit(start), F.lit(end)))


def _lines(spark: SparkSession, path: str, months: list[Row]) -> DataFrame:
    """The rows of the months with a positive ``lineas``, each from the load that holds it."""
    if not months:
        raise ValueError(f"no months are stored in {path}")
    schema = StructType.fromJson(json.loads(max(months, key=lambda m: m[LOAD])["esquema"]))
    by_load: dict[str, list[str | None]] = {}
    for month in months:
        if month["lineas"]:
            by_load.setdefault(month[LOAD], []).append(month[MONTH])
    if not by_load:
        return spark.createDataFrame([], schema)
    base = f"{path}/lines"
    stored = spark.read.schema(StructType([*schema.fields, StructField(LOAD, StringType())])).option("basePath", base)
    current = [(F.col(LOAD) == load) & is_month(_folder_month(F.col(MONTH)), held) for load, held in by_load.items()]
    rows = stored.parquet(*[f"{base}/{LOAD}={load}" for load in by_load])
    return _with_months(rows.where(reduce(lambda a, b: a | b, current)), schema)


def is_month(month: Column, months: Iterable[str | None]) -> Column:
    """Whether ``month`` is one of ``months``, among which NULL is a month like any other."""
    found = month.isin(*[m for m in months if m is not None])
    return F.coalesce(found, F.lit(None in months))


def _with_months(rows: DataFrame, schema: StructType) -> DataFrame:
    """Rows read from month folders, with ``mes`` as it was given and the columns in their own order."""
    return rows.select(*[_folder_month(F.col(MONTH)).alias(MONTH) if c == MONTH else q(c) for c in schema.names])
