"""Near-duplicate vectors by cosine, exactly, through a range join of a few coordinates at a time.

Two unit vectors of cosine ``c`` lie at the squared distance ``2 - 2c``. Split their coordinates into
blocks and share that distance out among the blocks: a pair that exceeds its share in every block is too
far apart as a whole. So each block is joined on its own, within its share, and only pairs found there
are compared in full. Vectors are first rotated to their principal axes, dealt out so that every block
begins with an axis along which vectors differ much. The join runs along that axis.

Equal vectors are folded into one beforehand. No pair is ever written: a task adds up each vector's
links and passes on one link per vector and group, enough to keep linked vectors connected. A pair that
several blocks find counts in the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.joins import checkpointed, stored


@dataclass(frozen=True)
class Subspaces:
    """A rotation, the columns of each block of rotated coordinates, and each block's share of the squared distance."""

    rotation: np.ndarray
    blocks: list[np.ndarray]
    budgets: np.ndarray

    @classmethod
    def fitted(cls, sample: np.ndarray, n_blocks: int, squared_distance: float) -> Subspaces:
        """Principal axes of the sample's unit vectors, dealt out in turn; shares follow the blocks' variance.

        Any rotation and any shares give right results. The sample only makes them selective.
        """
        size = sample.shape[1]
        values, axes = np.linalg.eigh(np.cov(sample.T) if len(sample) > 1 else np.eye(size))
        order = np.argsort(values)[::-1]
        blocks = [np.arange(b, size, n_blocks) for b in range(min(n_blocks, size))]
        spread = np.maximum(values[order], 0) + 1e-6
        share = np.array([spread[columns].sum() for columns in blocks]) / spread.sum()
        # A little more than the exact shares, for rounding.
        return cls(axes[:, order], blocks, share * squared_distance * (1 + 1e-9) + 1e-12)


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class _Group:
    """The vectors that one task holds, compared with each other and with all that pass by."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, block: int, cosine: float, spaces: Subspaces):
        self.ids, self.copies, self.block, self.cosine, self.spaces = ids, copies, block, cosine, spaces
        self.turned = _units(vectors) @ spaces.rotation
        part = self.turned[:, spaces.blocks[block]]
        # Times (b, |b|^2, 1) these rows give squared distances.
        self.rough = np.column_stack([-2 * part, np.ones(len(part)), (part * part).sum(1)]).astype(np.float32)
        self.links = np.zeros(len(ids), np.int64)
        self.names = np.arange(len(ids))

    def _within_share(self, mine: np.ndarray, others: np.ndarray, block: int) -> np.ndarray:
        columns = self.spaces.blocks[block]
        a, b = self.turned[mine][:, columns], others[:, columns]
        return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T) <= self.spaces.budgets[block]

    def meet(self, ids: np.ndarray, copies: np.ndarray, turned: np.ndarray, first: int | None = None, *, tile: int = 500) -> pa.RecordBatch:
        """Add up the links with these vectors, each of which stands for ``copies`` equal ones.

        ``first`` is given for vectors of the group itself, where they begin in it; each then meets
        only those before it. Returns (id, links, other): the links of these vectors, and one linked
        vector of the group for each.
        """
        part = turned[:, self.spaces.blocks[self.block]]
        rough = np.column_stack([part, (part * part).sum(1), np.ones(len(part))]).astype(np.float32).T
        links, partner = np.zeros(len(ids), np.int64), np.full(len(ids), -1)
        for start in range(0, len(self.ids) if first is None else first + len(ids), tile):
            # Rounding to single precision can't hide a pair within this margin.
            close = self.rough[start : start + tile] @ rough <= self.spaces.budgets[self.block] + 1e-5
            if not close.any():
                continue
            mine, theirs = start + np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
            linked = self.turned[mine] @ turned[theirs].T >= self.cosine
            if first is not None:
                linked &= mine[:, None] < first + theirs
            if not linked.any():
                continue
            linked &= self._within_share(mine, turned[theirs], self.block)
            for earlier in range(self.block):
                linked &= ~self._within_share(mine, turned[theirs], earlier)
            self.links[mine] += linked @ copies[theirs]
            links[theirs] += self.copies[mine] @ linked
            for column in np.flatnonzero(linked.any(0)):
                other = theirs[column]
                partners = mine[linked[:, column]]
                if partner[other] < 0:
                    partner[other] = partners[0]
                names = np.append(self.names[partners], self.names[partner[other]])
                if (names != names[0]).any():
                    self.names[np.isin(self.names, names)] = names.min()
        seen = np.flatnonzero(links)
        return _link_rows(ids[seen], links[seen], self.ids[partner[seen]])


def _link_rows(ids: np.ndarray, links: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (ids, links, others)], names=["id", "links", "other"])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def usable(vector: str, size: int) -> Column:
    """Whether a vector has ``size`` finite components that are not all zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(v) == size) & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def near_vectors(
    vectors: DataFrame,
    *,
    cosine: float = 0.95,
    n_blocks: int = 4,
    group_rows: int = 50_000,
    sample_rows: int = 10_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """(id, n_links, component_id, kept) of every vector, one row per input row.

    Vectors link if their cosine, in double precision, is at least ``cosine``. ``component_id`` is the
    smallest identifier reachable by links and ``kept`` marks the vector that bears it. NULL and zero
    vectors, those with NULL or non-finite components and those of another length than most link with
    nothing. Identifiers are integers, unique and not NULL.

    The rotation is fitted on ``sample_rows`` vectors. A group of the join adds up the links of about
    ``group_rows`` vectors and reads the others as a stream, so its memory is bounded. A range that holds more
    vectors is split into several groups.
    """
    if not 0 < cosine <= 1:
        raise ValueError("cosine must lie above 0 and not above 1")
    every = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    common = every.groupBy(F.size("vector").alias("size")).count().where("size > 0").orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1
    keyed = every.withColumn("usable", usable("vector", size)).select(
        "*", F.when(F.col("usable"), F.xxhash64("vector")).alias("h1"), F.when(F.col("usable"), F.xxhash64(F.lit(1), "vector")).alias("h2")
    )
    folded = checkpointed(
        keyed.where("usable").groupBy("h1", "h2")
        .agg(F.min_by("vector", "id").alias("vector"), F.min("id").alias("id"), F.count("*").alias("copies"))
    )

    rows = folded.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").collect()
    sample = _units(np.array([r.vector for r in rows], np.float64).reshape(-1, size))
    spaces = Subspaces.fitted(sample, n_blocks, 2 - 2 * cosine)

    found = checkpointed(_joined(folded, spaces, size, cosine, group_rows))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    names = connected_components(found.where("id != other"), "id", "other")
    judged = (
        folded.select("h1", "h2", "id", "copies").join(links, "id", "left").join(names, F.col("id") == F.col("node"), "left")
        .select("h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("component"))
        .where(F.col("links") > 0)
    )
    result = keyed.select("id", "h1", "h2").join(stored(judged, "near_vectors"), ["h1", "h2"], "left")
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"),
    )


def _joined(folded: DataFrame, spaces: Subspaces, size: int, cosine: float, group_rows: int) -> DataFrame:
    """(id, links, other): what each block's range join adds to a vector's links, and links that connect them."""
    reach = np.sqrt(spaces.budgets)
    axes = spaces.rotation[:, [columns[0] for columns in spaces.blocks]]

    def ranges(along: np.ndarray, block: int) -> np.ndarray:
        # Twice as wide as two vectors may lie apart, so that few are read by a second range.
        return np.floor(along / (4 * reach[block]) + 0.5).astype(np.int64)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = _units(_matrix(batch.column("vector"), size)) @ axes
            for block in range(len(reach)):
                found, n = np.unique(ranges(along[:, block], block), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), block)), pa.array(found), pa.array(n)], names=["block", "range", "n"])

    # No more rows than ranges, of which a unit vector's coordinate has few.
    counted = folded.select("vector").mapInArrow(sizes, "block long, range long, n long").groupBy("block", "range").agg(F.sum("n").alias("n"))
    groups: dict[tuple[int, int], range] = {}
    n_groups = 0
    for row in counted.orderBy("block", "range").collect():
        parts = -(-row["n"] // group_rows)
        groups[row["block"], row["range"]] = range(n_groups, n_groups + parts)
        n_groups += parts

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = _units(_matrix(batch.column("vector"), size)) @ axes
            ids = batch.column("id").to_numpy().astype(np.uint64)
            drawn = (ids * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            for (block, number), parts in groups.items():
                mine = ranges(along[:, block], block) == number
                # A pair meets once: in the lower range, or in the lower group of the same range.
                above = ranges(along[:, block] - reach[block], block) == number
                for k, group in enumerate(parts):
                    part = drawn % np.uint64(len(parts))
                    rows = np.flatnonzero(np.where(mine, part >= k, above))
                    picked = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(rows), group, np.int32)), pa.array(np.full(len(rows), block, np.int32)),
                            pa.array((mine & (part == k))[rows]), *picked.columns,
                        ],
                        names=["group", "block", "own", *picked.schema.names],
                    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A group's own vectors come first, then those that pass by."""
        own: list[pa.RecordBatch] = []
        group = None
        for batch in batches:
            n_own = batch.column("own").true_count
            own += [batch.slice(0, n_own)] if n_own else []
            if n_own == len(batch) or not own:
                continue
            group = group or held(own)
            passing = batch.slice(n_own)
            turned = _units(_matrix(passing.column("vector"), size)) @ spaces.rotation
            yield group.meet(passing.column("id").to_numpy(), passing.column("copies").to_numpy(), turned)
        if not own:
            return
        group = group or held(own)
        for first in range(0, len(group.ids), 2_000):
            some = slice(first, first + 2_000)
            yield group.meet(group.ids[some], group.copies[some], group.turned[some], first)
        linked = np.flatnonzero(group.links)
        yield _link_rows(group.ids[linked], group.links[linked], group.ids[group.names[linked]])

    def held(own: list[pa.RecordBatch]) -> _Group:
        ids, copies = (np.concatenate([b.column(c).to_numpy() for b in own]) for c in ("id", "copies"))
        vectors = np.concatenate([_matrix(b.column("vector"), size) for b in own])
        return _Group(ids, copies, vectors, own[0].column("block")[0].as_py(), cosine, spaces)

    vector_type = folded.schema["vector"].dataType.simpleString()
    columns = f"group int, block int, own boolean, id long, copies long, vector {vector_type}"
    return (
        folded.select("id", "copies", "vector").mapInArrow(dealt, columns)
        .repartitionById(max(n_groups, 1), "group").sortWithinPartitions(F.desc("own"))
        .mapInArrow(compared, "id long, links long, other long")
    )
