"""Removal of every byte covered by a long string that occurs anywhere else in the corpus.

Sorting the suffixes of a whole corpus is not needed to find its long repeats. Each window of
``length`` bytes is filed under the smallest digest of the short strings inside it. Equal windows
share that digest, and neighbouring windows mostly do too, so a text falls into a few stretches of
windows per kilobyte. Stretches filed alone hold no repeat and are dropped at once. The rest is
compared by merging Burrows-Wheeler transforms, in buckets of bounded size. Equal stretches take part
once, with their number as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.llm.bwt_merge import block_digests, repeated_starts
from salescope.session import run_folder

# A character in UTF-8, or any other byte of it, where every byte is read as one character.
CHARACTER_OR_REST = (
    r"([\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|\xED[\x80-\x9F][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})|[\x80-\xFF]"
)


def stretches(data: bytes | memoryview, length: int, width: int) -> Iterator[tuple[int, int, int, bool]]:
    """(key, first window, number of windows, whether the key occurs twice) of every stretch of windows.

    The key of a window is the least digest of the strings of ``width`` bytes inside it.
    """
    digests = block_digests(np.frombuffer(data, np.uint8), width)
    inside = length - width + 1
    if len(digests) < inside:
        return
    least, reach = digests, 1
    while reach < inside:
        step = min(reach, inside - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    cuts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1], [True]]))
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        key = least[start]
        again = np.count_nonzero(digests[start : end + inside - 1] == key) > 1
        yield int(key) - (1 << 63), start, end - start, again


def _runs(places: np.ndarray) -> list[dict[str, int]]:
    """Consecutive places as (start, end) pairs."""
    cuts = np.flatnonzero(np.diff(places) > 1)
    return [{"start": int(a), "end": int(b) + 1} for a, b in zip(places[np.append(0, cuts + 1)], places[np.append(cuts, len(places) - 1)])]


def remove_repeated_bytes(
    documents: DataFrame,
    *,
    length: int = 400,
    width: int = 100,
    bucket_bytes: int = 1_500_000,
    hot_bytes: int = 6_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(id, n_bytes, removed, kept, text) of every document, one row per input row.

    A byte of the UTF-8 text goes if a string of ``length`` bytes over it also starts anywhere
    else, in another document or in the same one. All strings are judged on the input. ``removed``
    has the maximal (start, end) byte ranges that went and ``kept`` the other bytes. ``text`` is the
    cleaned text: ``kept`` without the rest of characters that a cut has split. NULL texts are empty.
    Identifiers must be unique and not NULL, since a row that repeats another's identifier would share
    its ranges.

    Stretches under one key of more than ``hot_bytes`` would not fit a task. Their
    windows are grouped one by one instead, which splits over any number of tasks.
    """
    spark = documents.sparkSession
    id_type = documents.schema[id_column].dataType.simpleString()
    folder = run_folder(spark, "byte_dedup")
    texts = documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("data")
    )

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(start, 500) for batch in batches for start in range(0, batch.num_rows, 500)):
            found = []
            for row, text in enumerate(part["data"]):
                data = memoryview(text.as_buffer())
                for key, start, windows, again in stretches(data, length, width):
                    digest = xxhash.xxh3_64_intdigest(data[start : start + windows + length - 1]) - (1 << 63)
                    found.append((key, digest, row, start, windows, again))
            if found:
                keys, digests, rows, starts, windows, again = zip(*found)
                yield pa.record_batch({
                    "key": pa.array(keys, pa.int64()), "digest": pa.array(digests, pa.int64()), "id": part["id"].take(pa.array(rows)),
                    "start": pa.array(starts, pa.int32()), "windows": pa.array(windows, pa.int32()), "again": pa.array(again),
                })

    columns = f"key long, digest long, id {id_type}, start int, windows int, again boolean"
    texts.where(F.octet_length("data") >= length).mapInArrow(filed, columns).write.parquet(f"{folder}/filed")
    filed_rows = spark.read.schema(columns).parquet(f"{folder}/filed")

    distinct = filed_rows.groupBy("key", "digest").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "start", "windows")).alias("at"), F.max("again").alias("again")
    )
    by_key = Window.partitionBy("key")
    merged_bytes = F.col("at.windows") + length - 1
    open_rows = (
        distinct.withColumns({"kinds": F.count("*").over(by_key), "bytes": F.sum(merged_bytes).over(by_key)})
        .where((F.col("n") > 1) | (F.col("kinds") > 1) | F.col("again"))
    )
    open_rows.write.parquet(f"{folder}/open")
    open_rows = spark.read.schema(open_rows.schema).parquet(f"{folder}/open")
    volume = open_rows.agg(F.sum(merged_bytes)).first()[0] or 0
    buckets = 1 + volume // bucket_bytes

    wanted = open_rows.groupBy(F.col("at.id").alias("id")).agg(
        F.collect_list(F.struct("key", "digest", "n", "at.start", "at.windows", (F.col("bytes") > hot_bytes).alias("hot"))).alias("parts")
    )

    def with_piece(part: Column) -> Column:
        return part.withField("piece", F.substring("data", part["start"] + 1, part["windows"] + length - 1))

    # Texts stay out of the Python workers here and below: batches of whole texts take several times their size.
    pieces = (
        texts.join(wanted, "id").select(F.inline(F.transform("parts", with_piece)))
        .select("key", "digest", "n", "hot", "piece")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        places = repeated_starts(group["piece"].tolist(), length, copies=group["n"].tolist())
        found = group[["key", "digest"]].assign(runs=[_runs(p) if len(p) else [] for p in places])
        return found[[len(p) > 0 for p in places]]

    runs_type = "array<struct<start: int, end: int>>"
    pieces.write.parquet(f"{folder}/pieces")
    pieces = spark.read.schema(pieces.schema).parquet(f"{folder}/pieces")
    repeats = (
        pieces.where("not hot").groupBy(F.pmod(F.xxhash64("key"), F.lit(buckets)).alias("bucket"))
        .applyInPandas(compare, f"key long, digest long, runs {runs_type}")
    )
    if not open_rows.where(F.col("bytes") > hot_bytes).isEmpty():
        repeats = repeats.unionByName(_repeats_of_hot_keys(pieces.where("hot"), length))
    covered = (
        filed_rows.select("key", "digest", "id", F.col("start").alias("shift")).join(repeats, ["key", "digest"])
        .select("id", "shift", F.inline("runs"))
        .select("id", (F.col("start") + F.col("shift")).cast("long").alias("start"), (F.col("end") + F.col("shift") + length - 1).cast("long").alias("end"))
    )
    removed = F.coalesce("removed", F.array().cast("array<struct<start: long, end: long>>"))
    cleaned = texts.join(_maximal_ranges(covered), "id", "left").select(
        F.col("id").alias(id_column), F.octet_length("data").cast("long").alias("n_bytes"), removed.alias("removed"), "data"
    )
    cleaned = cleaned.select(id_column, "n_bytes", "removed", _outside(F.col("data"), F.col("removed")).alias("kept"))
    return cleaned.withColumn("text", _whole_characters(F.col("kept")))


def _maximal_ranges(ranges: DataFrame) -> DataFrame:
    """(id, removed) with the sorted ranges that the (id, start, end) rows cover; ranges that touch become one."""
    in_order = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
        .withColumn("number", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def _outside(data: Column, ranges: Column) -> Column:
    """The bytes of ``data`` outside its sorted ``ranges``."""

    def between(number: Column) -> Column:
        start = F.coalesce(F.get(ranges, number - 1)["end"], F.lit(0)).cast("int")
        end = F.coalesce(F.get(ranges, number)["start"], F.octet_length(data)).cast("int")
        return F.substring(data, start + 1, end - start).cast("string")

    pieces = F.transform(F.sequence(F.lit(0), F.size(ranges)), between)
    return F.when(F.size(ranges) == 0, data).otherwise(F.array_join(pieces, "").cast("binary"))


def _whole_characters(data: Column) -> Column:
    """The text of UTF-8 bytes without those that belong to no whole character."""
    whole = F.regexp_replace(F.decode(data, "ISO-8859-1"), CHARACTER_OR_REST, "$1")
    return F.when(F.is_valid_utf8(data.cast("string")), data.cast("string")).otherwise(F.encode(whole, "ISO-8859-1").cast("string"))


def _repeats_of_hot_keys(pieces: DataFrame, length: int) -> DataFrame:
    """(key, digest, runs) of the repeated windows of the pieces, by grouping the windows' own digests."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, digest, n, piece in zip(batch["key"], batch["digest"], batch["n"], batch["piece"]):
                found = [xxhash.xxh3_64_intdigest(piece[i : i + length]) - (1 << 63) for i in range(len(piece) - length + 1)]
                yield pd.DataFrame({"window": found, "place": np.arange(len(found)), "key": key, "digest": digest, "n": n})

    placed = pieces.mapInPandas(windows, "window long, place int, key long, digest long, n long")
    repeated = placed.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    return (
        placed.drop("n").join(repeated, "window").groupBy("key", "digest")
        .agg(F.collect_list(F.struct(F.col("place").alias("start"), (F.col("place") + 1).alias("end"))).alias("runs"))
    )


def summary(cleaned: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256, text) of the rows of ``remove_repeated_bytes``."""
    return cleaned.select(
        id_column, "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "text",
    )
