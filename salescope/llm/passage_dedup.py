"""Removal of passages that an earlier document already holds.

Texts are cut at line ends and sentence ends. Each piece is normalised and hashed; a short piece is
hashed together with its neighbours, so every word belongs to some digest. The digests are grouped
over the whole corpus. Every occurrence but the earliest ranked one counts as repeated. Neighbouring
repeated units are joined, and runs that are long enough are removed. Only repeated words are
removed. The offsets of what was removed refer to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.joins import stored
from salescope.session import run_folder

_UNIT_END = re.compile(r"\n|(?<=[.!?]) +")
_WORD = re.compile(r"\w+")


def units_of(text: str, min_words: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(digest, place of the first word, words, start, end) of every unit of a text.

    A unit is a line or sentence of at least ``min_words`` words. A shorter one is joined to as many
    of the next ones as it takes, and also to as many of the previous ones. So a repeated passage
    has the same units whatever stands before and after it. The digest ignores case, punctuation
    and the kind of white space.
    """
    start, lowered = 0, text.lower()
    lowered = lowered if len(lowered) == len(text) else text
    words: list[str] = []
    pieces: list[tuple[int, int, int, int]] = []
    for end, following in [*(m.span() for m in _UNIT_END.finditer(text)), (len(text), len(text))]:
        if found := _WORD.findall(lowered, start, end):
            pieces.append((len(words), len(words) + len(found), start, end))
            words += found
        start = following
    units: list[tuple[int, int]] = []
    for k, (first, last, _, _) in enumerate(pieces):
        i = j = k
        if last - first < min_words:
            while j + 1 < len(pieces) and pieces[j][1] - first < min_words:
                j += 1
            while i and last - pieces[i][0] < min_words:
                i -= 1
            units.append((i, k))
        units.append((k, j))
    for i, j in dict.fromkeys(units):
        first, last = pieces[i][0], pieces[j][1]
        if last - first >= min_words:
            yield xxhash.xxh3_64_intdigest(" ".join(words[first:last])) - (1 << 63), first, last - first, pieces[i][2], pieces[j][3]


def passages(units: list[tuple[int, int, int, int]], min_words: int, max_gap: int) -> list[tuple[int, int]]:
    """Spans of neighbouring repeated units that have ``min_words`` words in all.

    ``units`` has (place of the first word, words, start, end). Units with at most ``max_gap`` other
    words between them count as neighbours, but those words are in no span.
    """
    runs: list[list[tuple[int, int]]] = []
    counts: list[int] = []
    reached = 0
    for first, words, start, end in sorted(units):
        if not runs or first - reached > max_gap:
            runs.append([(start, end)])
            counts.append(words)
        else:
            if first > reached:
                runs[-1].append((start, end))
            else:
                runs[-1][-1] = (runs[-1][-1][0], max(end, runs[-1][-1][1]))
            counts[-1] += max(0, first + words - max(first, reached))
        reached = max(reached, first + words)
    return [span for run, count in zip(runs, counts) if count >= min_words for span in run]


def remove_repeated_passages(
    documents: DataFrame,
    *,
    min_passage_words: int = 30,
    min_unit_words: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``documents`` with the repeated passages cut out of the text, and their spans in ``removed``.

    The document with the smallest identifier keeps a passage; within one document the first
    occurrence stays. ``removed`` has the (start, end) of each cut in code points of the original
    text; an existing column of that name is replaced. Rows are never dropped, even if all of
    their text goes. NULL and empty texts stay as they are. Rows that repeat both identifier and
    text count as one document, and rows without an identifier are passed on unchanged.

    The corpus-wide grouping shuffles one small row per unit, combined on the map side, and no
    group is gathered in one task.
    """
    spark = documents.sparkSession
    id_type = documents.schema[id_column].dataType.simpleString()
    folder = run_folder(spark, "passage_dedup")
    version = F.xxhash64(F.col(text_column))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                part = batch.iloc[at : at + 1_000]
                found = [list(units_of(text, min_unit_words)) for text in part["text"]]
                rows = np.repeat(np.arange(len(part)), [len(f) for f in found])
                out = pd.DataFrame(
                    np.array([u for f in found for u in f], dtype=np.int64).reshape(-1, 5), columns=["digest", "first", "words", "start", "end"]
                )
                yield out.assign(id=part["id"].to_numpy()[rows], version=part["version"].to_numpy()[rows])

    columns = f"digest long, first int, words int, start int, end int, id {id_type}, version long"
    (
        documents.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
        .select(F.col(id_column).alias("id"), version.alias("version"), F.col(text_column).alias("text"))
        .mapInPandas(hashed, columns)
        .write.parquet(folder)
    )
    units = spark.read.schema(columns).parquet(folder)
    place = F.struct("id", "version", "start", "end")
    repeated = (
        units.groupBy("digest").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
        .where(F.col("earliest") != F.col("latest")).select("digest", "earliest")
    )
    # Occurrences that overlap the earliest one are part of the copy that stays.
    same_text = (F.col("id") == F.col("earliest.id")) & (F.col("version") == F.col("earliest.version"))
    later = units.join(repeated, "digest").where(~same_text | (F.col("start") >= F.col("earliest.end")))
    place_and_size = ("first", "words", "start", "end")
    per_text = later.groupBy("id", "version").agg(F.collect_set(F.struct(*place_and_size)).alias("units"))

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            repeats = ([tuple(u[c] for c in place_and_size) for u in units] for units in batch["units"])
            found = [passages(units, min_passage_words, min_unit_words - 1) for units in repeats]
            spans = [[{"start": a, "end": b} for a, b in runs] for runs in found]
            yield batch[["id", "version"]].assign(spans=spans)[[bool(f) for f in found]]

    spans_type = "array<struct<start: int, end: int>>"
    spans = per_text.mapInPandas(joined, f"id {id_type}, version long, spans {spans_type}")
    renamed = spans.select(F.col("id").alias("_id"), F.col("version").alias("_version"), F.col("spans").alias("_spans"))
    matched = documents.join(
        stored(renamed, "passage_dedup"),
        (F.col(id_column) == F.col("_id")) & (version == F.col("_version")),
        "left",
    )
    text, cuts = F.col(text_column), F.col("_spans")

    def piece(k: Column) -> Column:
        start = F.when(k == 0, 0).otherwise(F.get(cuts, k - 1)["end"])
        end = F.coalesce(F.get(cuts, k)["start"], F.length(text))
        return F.substr(text, start + 1, end - start)

    kept = F.array_join(F.transform(F.sequence(F.lit(0), F.size(cuts)), piece), "")
    shown = [F.when(cuts.isNull(), text).otherwise(kept).alias(c) if c == text_column else F.col(c) for c in documents.columns if c != "removed"]
    return matched.select(*shown, F.coalesce(cuts, F.array().cast(spans_type)).alias("removed"))
