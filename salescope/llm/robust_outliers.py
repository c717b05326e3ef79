"""Quality rules and robust multivariate outliers, in DataFrame functions only.

Base rules count words, symbols and repeats in every text. What they keep is judged within its
group, such as language and source: a few transformed statistics of each text are compared with a
minimum-covariance-determinant estimate of the group's centre and spread, and texts too far away
in Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.joins import stored
from salescope.session import run_folder

#: White space between words.
BLANKS = r"[\x20\x09-\x0D]+"
#: Transformed statistics that the distances are measured in.
VECTOR = ("word_length", "symbols", "repeated_lines")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """The words of a text: maximal runs of characters other than blanks."""
    return F.filter(F.split(text, BLANKS), lambda word: word != "")


def _covered_by_repeats(windows: Column, width: int) -> Column:
    """Number of words in windows whose digest occurs more than once; ``windows`` is in text order."""
    placed = F.sort_array(F.transform(windows, lambda digest, at: F.struct(digest.alias("d"), at.alias("at"))))

    def repeated(rows: Column) -> Column:
        same = lambda row, other: F.coalesce(F.get(rows, other)["d"] == row["d"], F.lit(False))
        return F.filter(rows, lambda row, i: same(row, i - 1) | same(row, i + 1))

    starts = F.sort_array(F.transform(_let(placed, repeated), lambda row: row["at"]))
    state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        starts,
        state,
        lambda acc, at: F.struct(
            (at + width).alias("end"), (acc["n"] + width - F.greatest(acc["end"] - at, F.lit(0))).alias("n")
        ),
        lambda acc: acc["n"].cast("long"),
    )


def repeated_words(words: Column, width: int = 8) -> Column:
    """Number of words in windows of ``width`` words that the text holds twice or more, first ones included."""

    def count(digests: Column) -> Column:
        windows = F.transform(
            F.slice(digests, 1, F.size(digests) - (width - 1)), lambda _, i: F.xxhash64(F.slice(digests, i + 1, width))
        )
        return _let(
            windows,
            lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(
                _covered_by_repeats(w, width)
            ),
        )

    digests = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) < width, F.lit(0).cast("long")).otherwise(_let(digests, count))


def text_counts(documents: DataFrame, keys: Sequence[str], text_column: str = "text") -> DataFrame:
    """The ``keys`` and n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of every text.

    A NULL text counts as an empty one. A repeated line is a line with a word that equals an
    earlier line of the same text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def measure(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return documents.select(
        *(F.col(k) for k in keys),
        _let(words_of(text), measure).alias("_words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
    ).select(*keys, "_words.n_words", "_words.word_chars", "n_symbols", "n_dup_lines", "_words.n_repeat_words")


def _factor(spread: Sequence[Sequence[Column]]) -> list[list[Column]]:
    """The lower Cholesky factor of a covariance matrix."""
    lower: list[list[Column]] = []
    for i, row in enumerate(spread):
        lower.append([])
        for j in range(i + 1):
            left = row[j]
            for k in range(j):
                left = left - lower[i][k] * lower[j][k]
            lower[i].append(F.sqrt(F.greatest(left, F.lit(1e-9))) if i == j else left / lower[j][j])
    return lower


def _distance(vector: Sequence[Column], centre: Sequence[Column], spread: Sequence[Sequence[Column]]) -> Column:
    """Squared Mahalanobis distance by forward substitution in the factor of the covariance."""
    lower, solved = _factor(spread), []
    for i, value in enumerate(vector):
        value = value - centre[i]
        for k in range(i):
            value = value - lower[i][k] * solved[k]
        solved.append(value / lower[i][i])
    return sum((x * x for x in solved), F.lit(0.0))


class _Estimates:
    """Names of the columns that hold the centre ``_m0``... and the covariance ``_c00``, ``_c10``... of an estimate."""

    def __init__(self, size: int):
        self.size = size
        self.pairs = [(i, j) for i in range(size) for j in range(i + 1)]
        self.columns = [f"_m{i}" for i in range(size)] + [f"_c{i}{j}" for i, j in self.pairs]
        self.centre = [F.col(f"_m{i}") for i in range(size)]
        self.spread = [[F.col(f"_c{max(i, j)}{min(i, j)}") for j in range(size)] for i in range(size)]

    def determinant(self) -> Column:
        lower = _factor(self.spread)
        return F.pow(reduce(lambda a, b: a * b, (lower[i][i] for i in range(self.size))), 2)

    def of(self, values: Sequence[Column], floor: float) -> list[Column]:
        """Aggregates for the centre and covariance of ``values``."""
        means = [F.avg(v).alias(f"_m{i}") for i, v in enumerate(values)]
        return means + [(F.covar_pop(values[i], values[j]) + (floor if i == j else 0.0)).alias(f"_c{i}{j}") for i, j in self.pairs]


def robust_estimates(
    rows: DataFrame,
    key: str,
    vector: Sequence[str],
    *,
    coverage: float = 0.75,
    floor: float = 0.05,
    random_starts: int = 3,
    first_steps: int = 2,
    max_steps: int = 20,
    tolerance: float = 1e-3,
) -> DataFrame:
    """The minimum-covariance-determinant estimate of every ``key``: (key, _n, _det, _m*, _c*).

    The estimate is the mean and covariance of that ``coverage`` of a key's rows whose covariance has
    the smallest determinant. It is searched from several starts: the medians, and a few rows drawn at
    random, one more than the vector has entries. A step takes the nearest rows by the estimate at hand,
    and their mean and covariance as the next one, which never raises the determinant. The best start
    after ``first_steps`` steps goes on until its determinant falls by no more than ``tolerance``.
    ``floor`` is added to all variances, so a statistic that is the same in nearly all rows doesn't
    reject small departures, and any number of rows has an estimate.

    ``rows`` is read twice per step and should be a stored table. Estimates are few and broadcast after
    a size check; only sums and quantile sketches per key are shuffled.
    """
    names = _Estimates(len(vector))
    values = [F.col(v) for v in vector]
    median = lambda c: F.percentile_approx(c, 0.5, 1000)

    picked = range(len(vector) + 1)
    drawn = {(s, j): F.min_by(F.array(*values), F.xxhash64(F.lit(f"{s} {j}"), *rows.columns)) for s in range(random_starts) for j in picked}
    first = rows.groupBy(key).agg(
        F.count("*").alias("_n"), F.array(*[median(v) for v in values]).alias("_medians"),
        *[F.array(*[drawn[s, j] for j in picked]).alias(f"_r{s}") for s in range(random_starts)],
    )
    first = stored(first, "robust_outliers")
    apart = [median(F.abs(v - F.col("_medians")[i])).alias(f"_s{i}") for i, v in enumerate(values)]
    spreads = rows.join(first.select(key, "_medians"), key).groupBy(key).agg(*apart)
    typical = [F.pow(1.4826 * F.col(f"_s{i}"), 2) + floor if i == j else F.lit(0.0) for i, j in names.pairs]
    starts = first.join(spreads, key).select(
        key, F.lit(-1).alias("_start"), F.lit(float("inf")).alias("_det"),
        *[c.alias(n) for c, n in zip([F.col("_medians")[i] for i in range(names.size)] + typical, names.columns)],
    )
    for s in range(random_starts):
        row = first.select(key, F.explode(f"_r{s}").alias("_v"))
        some = row.groupBy(key).agg(*names.of([F.col("_v")[i] for i in range(names.size)], floor))
        starts = starts.unionByName(some.withColumns({"_start": F.lit(s), "_det": F.lit(float("inf"))}))

    def step(estimates: DataFrame) -> DataFrame:
        near = rows.join(estimates, key).select(key, "_start", F.col("_det").alias("_before"), *vector, _distance(values, names.centre, names.spread).alias("_d"))
        reach = near.groupBy(key, "_start").agg(F.percentile_approx("_d", coverage, 1000).alias("_reach"))
        near = near.join(stored(reach, "robust_outliers"), [key, "_start"]).where(F.col("_d") <= F.col("_reach"))
        refined = near.groupBy(key, "_start").agg(F.first("_before").alias("_before"), *names.of(values, floor))
        return stored(refined.withColumn("_det", names.determinant()), "robust_outliers")

    estimates = stored(starts, "robust_outliers")
    for number in range(max_steps):
        estimates = step(estimates)
        if number + 1 == first_steps:
            best = estimates.groupBy(key).agg(F.min_by(F.struct(*[c for c in estimates.columns if c != key]), F.struct("_det", "_start")).alias("_best"))
            estimates = stored(best.select(key, "_best.*"), "robust_outliers")
        elif number >= first_steps and estimates.where(F.col("_det") < (1 - tolerance) * F.col("_before")).isEmpty():
            break
    return estimates.join(first.select(key, "_n"), key).select(key, "_n", "_det", *names.columns)


def robust_distances(
    rows: DataFrame, group: Sequence[str], vector: Sequence[str] = VECTOR, *, prior_rows: int = 50, **search: float
) -> DataFrame:
    """``rows`` with ``distance2``, the squared robust distance of each row to its group's centre.

    Groups nest: with ``("lang", "source")``, every source within a language has an estimate of its own
    (see :func:`robust_estimates`, which takes ``search``), and so has every language. A group's estimate
    is averaged with that of the group around it, which counts as ``prior_rows`` rows. So a group of few
    rows is judged much as its language is, and a large one by its own rows. NULL is a group value like
    any other. ``rows`` should be a stored table.
    """
    names = _Estimates(len(vector))
    values = [F.col(v) for v in vector]
    levels = range(1, len(group) + 1)
    keys = {n: F.xxhash64(F.lit(n), *[part for g in group[:n] for part in (F.col(g), F.col(g).isNull())]) for n in levels}
    keyed = rows.select("*", *[keys[n].alias(f"_key{n}") for n in levels])
    every = keyed.select(*rows.columns, F.explode(F.array(*[f"_key{n}" for n in levels])).alias("_key"))
    estimates = stored(robust_estimates(every, "_key", vector, **search), "robust_outliers")

    # The nearest rows alone spread less than all of them. The median distance tells by how much.
    measured = every.join(estimates, "_key").withColumn("_d", _distance(values, names.centre, names.spread))
    usual = chi_squared_median(len(vector))
    scales = measured.groupBy("_key").agg(F.greatest(F.percentile_approx("_d", 0.5, 1000) / usual, F.lit(1.0)).alias("_scale"))
    scaled = estimates.join(scales, "_key").select(
        "_key", "_n", *[(F.col(c) * F.col("_scale") if c.startswith("_c") else F.col(c)).alias(c) for c in names.columns]
    )
    scaled = stored(scaled, "robust_outliers")

    nested = stored(keyed.select(*[f"_key{n}" for n in levels]).distinct(), "robust_outliers")
    judged_by = nested
    for n in levels:
        own = scaled.select(F.col("_key").alias(f"_key{n}"), "_n", *[F.col(c).alias(f"_own{c}") for c in names.columns])
        joined = judged_by.join(own, f"_key{n}")
        weight = F.col("_n") / (F.col("_n") + prior_rows) if n > 1 else F.lit(1.0)
        before = {c: F.col(c) if n > 1 else F.lit(0.0) for c in names.columns}
        judged_by = joined.select(*nested.columns, *[(weight * F.col(f"_own{c}") + (1 - weight) * before[c]).alias(c) for c in names.columns])
    last = f"_key{len(group)}"
    judged_by = stored(judged_by.select(last, *names.columns), "robust_outliers")
    return keyed.join(judged_by, last).select(*rows.columns, _distance(values, names.centre, names.spread).alias("distance2"))


def chi_squared_median(degrees: int) -> float:
    """The median of the chi-squared distribution, to about 1 %."""
    return degrees * (1 - 2 / (9 * degrees)) ** 3


def judge_texts(
    documents: DataFrame,
    *,
    group: Sequence[str] = ("lang", "source"),
    cutoff: float = 60.0,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(id, counts, base_failed, distance2, kept) of every text, one row per input row.

    A text fails the base rules with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of its words in repeated windows. The others are kept if their squared
    robust distance is at most ``cutoff``, a bound far in the tail of the chi-squared
    distribution, so that only texts unlike anything in their group go. NULL texts are empty and
    fail; a NULL group value forms a group of its own.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "text_counts")
    source = documents.select(
        F.col(id_column).alias("_id"), F.col(text_column).alias("_text"), *(F.col(g).alias(f"_g{i}") for i, g in enumerate(group))
    )
    groups = [f"_g{i}" for i in range(len(group))]
    counts = text_counts(source, ["_id", *groups], "_text")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    counts.withColumn("base_failed", failed).write.parquet(folder)
    counts = spark.read.parquet(folder)
    per_word = lambda c: F.col(c) / F.col("n_words")
    passed = counts.where(~F.col("base_failed")).withColumns(
        {
            "word_length": 4 * F.log(per_word("word_chars")),
            "symbols": F.log1p(20 * per_word("n_symbols")),
            "repeated_lines": F.log1p(20 * per_word("n_dup_lines")),
        }
    )
    judged = robust_distances(passed, groups).drop(*VECTOR)
    rejected = counts.where("base_failed").withColumn("distance2", F.lit(None).cast("double"))
    return judged.unionByName(rejected).select(
        F.col("_id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance2", F.lit(0.0)) <= cutoff)).alias("kept"), "distance2",
    )
