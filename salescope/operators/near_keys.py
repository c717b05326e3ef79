"""The smallest column sets that identify a table's rows, always or almost always.

Sets are searched level by level, from one column upwards. Adding a column never lowers the number of
distinct values of a set, so nothing that contains a set already found is looked at. A set also has at
most as many distinct values as its parts multiplied, which rules out most sets of columns with few
values. The others are sized by sketches, many in one pass, and only those near the limit are counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salescope.functions.columns import null_aware_tuple, q
from salescope.session import run_folder

#: Sketches of 2^14 registers have a standard error of 0.8 %; six times that is the margin for ruling a set out.
LG_K, MARGIN = 14, 0.05

#: Column sets sized or counted in one pass.
SETS_PER_PASS = 200

#: Whole rows, and tuples of column sets, that one task tells apart; larger tables get more tasks, not larger ones.
ROWS_PER_TASK, TUPLES_PER_TASK = 100_000, 1_000_000


def candidate_columns(table: DataFrame) -> list[str]:
    """All columns but amounts, which are stored as decimals with six places."""
    return [f.name for f in table.schema.fields if f.dataType != DecimalType(18, 6)]


def near_keys(table: DataFrame, columns: Sequence[str] | None = None, max_width: int = 3, min_share: float = 0.99) -> DataFrame:
    """(columnas, ancho, claves, filas) of every smallest column set with a distinct tuple for ``min_share`` of the rows.

    Rows equal in all columns of the table count once; ``filas`` is the number of different rows and
    ``claves`` that of different tuples of the set, NULL a value. Sets have at most ``max_width`` columns
    and contain no smaller such set. ``columns`` defaults to :func:`candidate_columns`.
    """
    spark = table.sparkSession
    columns = list(columns or candidate_columns(table))
    # One number per value stands for it from here on, so later passes read little.
    folder = run_folder(spark, "near_keys")
    different = table.repartition(-(-table.count() // ROWS_PER_TASK) or 1, *map(q, table.columns)).distinct()
    hashed = different.select(*[F.xxhash64(null_aware_tuple([c])).alias(f"h{i}") for i, c in enumerate(columns)])
    hashed.write.parquet(folder)
    rows = spark.read.schema(hashed.schema).parquet(folder)
    cores = spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        # Too little data to be read by all cores, but each row is looked at many times.
        rows = rows.repartition(cores)
    n_rows = rows.count()
    least = min_share * n_rows

    found: dict[tuple[int, ...], int] = {}
    sizes: dict[tuple[int, ...], float] = {(): 1.0}
    for width in range(1, max_width + 1 if n_rows else 1):
        open_sets = [
            s for s in combinations(range(len(columns)), width)
            if not any(set(k) <= set(s) for k in found) and _most(s, sizes) * (1 + MARGIN) >= least
        ]
        sizes |= _estimated(rows, open_sets)
        counted = _counted(rows, n_rows, [s for s in open_sets if sizes[s] * (1 + MARGIN) >= least])
        found |= {s: n for s, n in counted.items() if n >= least}
    result = [(", ".join(columns[i] for i in s), len(s), n, n_rows) for s, n in found.items()]
    return spark.createDataFrame(result, "columnas string, ancho int, claves long, filas long")


def _most(columns: tuple[int, ...], sizes: dict[tuple[int, ...], float]) -> float:
    """A bound on the distinct tuples of a set: those of a smaller set times those of the column left out."""
    splits = [(columns[:i] + columns[i + 1 :], (c,)) for i, c in enumerate(columns)]
    return min((sizes[a] * sizes[b] for a, b in splits if a in sizes and b in sizes), default=float("inf"))


def _passes(sets: Sequence[tuple[int, ...]]) -> Iterable[Sequence[tuple[int, ...]]]:
    return (sets[i : i + SETS_PER_PASS] for i in range(0, len(sets), SETS_PER_PASS))


def _estimated(rows: DataFrame, sets: Sequence[tuple[int, ...]]) -> dict[tuple[int, ...], float]:
    """About how many distinct tuples each set has."""
    sizes: dict[tuple[int, ...], float] = {}
    for some in _passes(sets):
        sketches = [F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*[f"h{i}" for i in s]), LG_K)).alias(str(n)) for n, s in enumerate(some)]
        sizes |= dict(zip(some, map(float, rows.agg(*sketches).first())))
    return sizes


def _counted(rows: DataFrame, n_rows: int, sets: Sequence[tuple[int, ...]]) -> dict[tuple[int, ...], int]:
    """How many distinct tuples each set has."""
    counts: dict[tuple[int, ...], int] = {}
    for some in _passes(sets):
        tuples = [F.struct(F.lit(n).alias("set"), F.array(*[f"h{i}" for i in s]).alias("tuple")) for n, s in enumerate(some)]
        # Nearly all tuples differ, so they are dealt to their tasks first instead of being combined before that.
        tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows * len(some) // TUPLES_PER_TASK))
        distinct = rows.select(F.inline(F.array(*tuples))).repartition(tasks, "set", "tuple").distinct()
        counts |= {some[r["set"]]: r["count"] for r in distinct.groupBy("set").count().collect()}
    return counts
