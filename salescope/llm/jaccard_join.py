"""Texts linked by the exact Jaccard similarity of their word n-grams, found by PartEnum signatures.

Every text becomes the set of its distinct n-grams. The domain of n-grams is divided into
partitions, and each partition into three parts. Every subset of two parts gives one signature: a
digest of what the set holds there. There are so many partitions that two sufficiently similar sets
differ in at most one n-gram of some partition, so they agree in two of its parts. How many that
takes depends on the size of the sets, so sets are compared within bands of about equal size. Sets
that share a signature by chance are told apart by a small histogram of each set, and the rest are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.llm.components import connected_components
from salescope.llm.joins import stored
from salescope.session import run_folder

#: Parts of a partition; each signature leaves out one of them.
PARTS = 3
#: Partitionings tried for a set that leaves too many subsets of parts empty.
ATTEMPTS = 6
#: Least number of bins of a histogram; a power of 2.
BINS = 128
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = values + np.uint64(salt * 0x632BE59BD9B4E019 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct digests of the runs of ``width`` words; of the whole text if it is shorter."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(words) - width + 1)
    joined = np.full(runs, min(width, len(words)), np.uint64)
    for i in range(min(width, len(words))):
        joined = _mixed(joined * _ODD + digests[i : i + runs])
    return np.unique(joined)


def _digest(found: np.ndarray) -> int:
    """A signed digest of a whole set."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


@lru_cache(maxsize=8)
def band_limits(percent: int) -> np.ndarray:
    """Largest set size of each band. A set's partners lie in its own band or a neighbouring one."""
    limits = [1]
    while limits[-1] < 1 << 40:
        limits.append(max(limits[-1] + 1, limits[-1] * max(135, 10_000 // percent + 1) // 100))
    return np.array(limits)


def signatures(found: np.ndarray, percent: int) -> np.ndarray:
    """PartEnum signatures of a set of digests.

    Two sets of similarity ``percent`` or more, and at most u elements each, differ in at most
    d = 2u (100 - percent) / (100 + percent) elements. Two differences or more fit into d / 2
    partitions at most. With d / 2 + 1 + spare partitions, more than ``spare`` of them have one
    difference or none, and there the sets agree in a subset of parts. A subset that both leave
    empty tells nothing and gives no signature; a set with such subsets in more than ``spare``
    partitions is partitioned anew by other digests, and in the end it is compared with all others
    that never succeeded.
    """
    limits, size = band_limits(percent), len(found)
    if not size:
        return np.zeros(0, np.int64)
    own = int(np.searchsorted(limits, size))
    bands = [own] if 100 * size // percent <= limits[own] else [own, own + 1]
    made = []
    for band in bands:
        differing = 2 * int(limits[band]) * (100 - percent) // (100 + percent)
        if not differing:
            continue
        spare = 1 + differing // 16
        partitions = differing // 2 + 1 + spare
        edges = np.array([(i << 64) // (PARTS * partitions) for i in range(PARTS * partitions)], np.uint64)
        for attempt in range(ATTEMPTS + 1):
            name = np.uint64(band * 16 + attempt)
            if attempt == ATTEMPTS:
                made.append(_mixed(np.array([name]), 3))
                break
            placed = found if not attempt else np.sort(_mixed(found, attempt))
            cuts = np.append(np.searchsorted(placed, edges), size)
            totals = np.append(np.uint64(0), np.cumsum(_mixed(placed, 1)))[cuts]
            held, sums = (np.diff(ends).reshape(partitions, PARTS) for ends in (cuts, totals))
            others_held = held.sum(1, keepdims=True) - held
            others_sum = sums.sum(1, keepdims=True, dtype=np.uint64) - sums
            filled = np.flatnonzero(others_held)
            made.append(_mixed(others_sum.ravel()[filled] + _mixed(filled.astype(np.uint64) * np.uint64(1 << 20) + name, 2)))
            if np.count_nonzero((others_held == 0).any(1)) <= spare:
                break
    return np.concatenate(made).view(np.int64) if made else np.zeros(0, np.int64)


def histogram(found: np.ndarray) -> bytes:
    """How many digests fall into each of at least ``BINS`` bins, up to 255; large sets have more bins.

    Two histograms differ by no more than the sets do, so far apart ones rule out a link.
    """
    bins = max(BINS, 1 << (len(found) // 8).bit_length())
    return np.minimum(np.bincount((found & np.uint64(bins - 1)).astype(np.int64), minlength=bins), 255).astype(np.uint8).tobytes()


def _aligned(histograms: np.ndarray) -> np.ndarray:
    """Histograms as rows of a matrix, with the bins of the larger ones added up to fit the smallest."""
    bins = min(map(len, histograms))
    return np.array([np.frombuffer(h, np.uint8).reshape(-1, bins).sum(0, dtype=np.int32) for h in histograms])


def _plausible_heads(histograms: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set that it may be connected to by links."""
    root = np.arange(len(sizes))
    for i in range(len(sizes) - 1):
        allowed = (sizes[i] + sizes[i + 1 :]) * (100 - percent) // (100 + percent)
        near = np.abs(histograms[i + 1 :] - histograms[i]).sum(1) <= allowed
        joined = np.unique(root[np.append(np.flatnonzero(near) + i + 1, i)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root


def _in_blocks(rows: DataFrame, group: str, member: str, block_size: int) -> DataFrame:
    """``rows`` with ``block`` and ``pair``, so that any two members of a group meet under one pair of blocks."""
    blocks = F.ceil(F.count("*").over(Window.partitionBy(group)) / block_size).cast("int")
    placed = rows.withColumn("_blocks", blocks).withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("_blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    return placed.withColumn("pair", F.explode(pairs)).drop("_blocks")


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(digests, sizes, histograms) of every run of rows with the same ``group``, also across batches."""
    left = None
    for batch in batches:
        rows = batch if left is None else pd.concat([left, batch], ignore_index=True)
        cuts = np.flatnonzero(np.diff(rows["group"].to_numpy())) + 1
        left = rows.iloc[cuts[-1] if len(cuts) else 0 :]
        columns = [rows[c].to_numpy() for c in ("digest", "n", "histogram")]
        for a, b in zip(np.append(0, cuts[:-1]), cuts):
            yield tuple(c[a:b] for c in columns)
    if left is not None and len(left):
        yield tuple(left[c].to_numpy() for c in ("digest", "n", "histogram"))


def _linked(sets: list[np.ndarray], blocks: np.ndarray | None, copies: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the first set it is connected to and the number of texts it is linked to.

    With ``blocks``, only sets of different blocks are compared; other tasks compare those of the same.
    """
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], sizes.cumsum()[:-1]])
    held = np.zeros(flat.max() + 1, bool)
    root, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    for i in range(len(sets)):
        mine = flat[starts[i] : starts[i] + sizes[i]]
        held[mine] = True
        shared = np.add.reduceat(held[flat], starts, dtype=np.int64)
        held[mine] = False
        near = 100 * shared >= percent * (sizes + sizes[i] - shared)
        near[i] = False
        if blocks is not None:
            near &= blocks != blocks[i]
        links[i] = copies[near].sum()
        joined = np.unique(root[np.append(np.flatnonzero(near), i)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root, links


def jaccard_components(
    documents: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    block_sets: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(id, n_shingles, component_id, n_links) of every document, one row per input row.

    Two documents are linked if their n-gram sets have a Jaccard similarity of at least ``percent``
    in a hundred. ``component_id`` is the smallest identifier reachable by links and ``n_links`` the
    number of other documents linked directly. Words are lower-cased in A-Z only and separated by
    ASCII white space. NULL texts and texts without words have an empty set and no links.
    Identifiers should be unique; rows without one are left out.

    Equal sets are compared once. Sets that share a signature, directly or through others, are
    compared in blocks of ``block_sets``, so a large group is spread over many tasks.
    """
    spark = documents.sparkSession
    id_type = documents.schema[id_column].dataType.simpleString()
    folder = run_folder(spark, "jaccard_join")
    texts = documents.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(text, width) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "n": [len(f) for f in found],
                    "digest": [_digest(f) for f in found],
                    "histogram": [histogram(f) for f in found],
                }
            )

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(text, width) for text in batch["text"]]
            yield pd.DataFrame({"digest": [_digest(f) for f in found], "marks": [signatures(f, percent) for f in found]})

    columns = f"id {id_type}, n long, digest long, histogram binary"
    texts.mapInPandas(described, columns).write.parquet(f"{folder}/sets")
    sets = spark.read.schema(columns).parquet(f"{folder}/sets")

    by_mark = Window.partitionBy("mark")
    sharing = (
        texts.select("text").mapInPandas(signed, "digest long, marks array<long>")
        .select(F.explode("marks").alias("mark"), "digest")
        .withColumns(
            {
                "members": F.bit_xor(F.xxhash64("digest")).over(by_mark),
                "least": F.min("digest").over(by_mark),
                "most": F.max("digest").over(by_mark),
            }
        )
        .where("least < most").select("members", "digest").distinct()
    )
    copies = sets.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("histogram").alias("histogram")
    )

    def tell_apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for digests, sizes, histograms in _groups(batches):
            root = _plausible_heads(_aligned(histograms), sizes, percent)
            joined = root != np.arange(len(root))
            if joined.any():
                yield pd.DataFrame({"digest": digests[joined], "head": digests[root[joined]]})

    plausible = (
        _in_blocks(sharing, "members", "digest", 5 * block_sets).join(copies.select("digest", "n", "histogram"), "digest")
        .select("members", "pair", "digest", "n", "histogram")
        .repartition("members", "pair").sortWithinPartitions("members", "pair")
        .withColumn("group", F.xxhash64("members", "pair")).select("group", "digest", "n", "histogram")
        .mapInPandas(tell_apart, "digest long, head long")
    )
    candidates = connected_components(plausible.distinct(), "digest", "head")
    placed = candidates.join(copies.drop("histogram", "n"), candidates["node"] == copies["digest"]).select("id", "digest", "copies", "component")
    compared = texts.join(stored(_in_blocks(placed, "component", "digest", block_sets), "jaccard_join"), "id")

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("digest").sort_values("digest", ignore_index=True)
        found = [shingles(text, width) for text in group["text"]]
        pair = group["pair"].iloc[0]
        blocks = group["block"].to_numpy() if pair["low"] != pair["high"] else None
        root, links = _linked(found, blocks, group["copies"].to_numpy(), percent)
        return pd.DataFrame({"digest": group["digest"], "head": group["digest"].to_numpy()[root], "links": links})

    compared.groupBy("component", "pair").applyInPandas(verify, "digest long, head long, links long").write.parquet(f"{folder}/links")
    links = spark.read.schema("digest long, head long, links long").parquet(f"{folder}/links")
    joined = connected_components(links.where("digest != head").select("digest", "head").distinct(), "digest", "head")
    direct = links.groupBy("digest").agg(F.sum("links").alias("links"))
    classes = (
        copies.drop("histogram").join(joined.withColumnRenamed("node", "digest"), "digest", "left").join(direct, "digest", "left")
        .withColumn("class", F.coalesce("component", "digest"))
        .withColumn("component_id", F.min("id").over(Window.partitionBy("class")))
        .select("digest", "copies", "component_id", F.coalesce("links", F.lit(0)).alias("links"))
    )
    filled = F.col("n") > 0
    return sets.drop("histogram").join(classes, "digest").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(filled, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        F.when(filled, F.col("links") + F.col("copies") - 1).otherwise(0).alias("n_links"),
    )
