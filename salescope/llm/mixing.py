"""Mixing of sources to target weights by iterative proportional fitting, in DataFrame functions only.

The corpus is summed up to cells: one per combination of the mixed attributes, with its tokens.
Raking scales the cells' weights to the target share of each attribute in turn until all shares
hold together. No cell can give more than it has, so what a scarce one lacks is raked over the
others. A text is then drawn with the probability that its cell needs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.llm.joins import stored
from salescope.session import checkpoint_root


def tempered_shares(cells: DataFrame, attribute: str, exponent: float) -> DataFrame:
    """(attribute, share) with shares proportional to the tokens of each value to a power.

    An exponent below 1 raises small values and lowers large ones; 1 leaves them as they are.
    """
    powers = cells.groupBy(attribute).agg(F.pow(F.sum("tokens").cast("double"), F.lit(exponent)).alias("power"))
    return powers.select(attribute, (F.col("power") / F.sum("power").over(Window.partitionBy())).alias("share"))


def fill(rows: DataFrame, share: str, room: str) -> DataFrame:
    """``rows`` with ``share`` scaled to a sum of 1, but nowhere above ``room``.

    What does not fit goes to the other rows in proportion to their shares. If the room of all rows
    with a share is too small, all of it is used.
    """
    order = Window.partitionBy().orderBy(F.when(F.col(share) > 0, F.col(room) / F.col(share)).asc_nulls_last())
    full = F.coalesce(F.sum(room).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum(share).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # The scale that fits, with the tightest rows full and the rest scaled, is the largest of these.
    scale = F.coalesce(F.max("_scale").over(Window.partitionBy()), F.lit(0.0))
    scaled = rows.withColumn("_scale", F.when(rest > 0, (1 - full) / rest))
    return scaled.withColumn(share, F.least(F.col(room), F.col(share) * scale)).drop("_scale")


def rake(
    cells: DataFrame,
    targets: Mapping[str, DataFrame],
    *,
    token_share: float,
    tolerance: float = 1e-4,
    max_rounds: int = 50,
    rounds_per_job: int = 4,
) -> DataFrame:
    """``cells`` with ``weight``, whose sums match the target share of every attribute value.

    ``cells`` has the attributes and ``tokens``. Each target has an attribute and ``share``. A
    value without a target gets no weight, and targets of absent values are left to the others.
    Weights are shares of a sample that has ``token_share`` of all tokens. ``room`` is the weight of
    a cell that is taken whole, and no weight exceeds it. A value with too few tokens for its
    target is taken whole, and the other targets grow in proportion.
    Fitting stops when no share is off by more than ``tolerance``, when the shares get no closer
    because the tokens do not allow all targets at once, or after ``max_rounds``. The weights sum
    to 1 in any case, unless all cells with a weight are taken whole.
    """
    spark = cells.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    total = F.sum("tokens").over(Window.partitionBy())
    fitted = cells.withColumn("weight", F.col("tokens") / F.when(total > 0, total)).withColumn("room", F.col("weight") / token_share)
    for attribute, shares in targets.items():
        values = fitted.groupBy(F.col(attribute).alias("_value")).agg(F.sum("room").alias("_room"))
        present = shares.join(values, F.col(attribute).eqNullSafe(F.col("_value")))
        present = fill(present, "share", "_room").select("_value", F.col("share").alias(f"_{attribute}"))
        fitted = (
            fitted.join(present, F.col(attribute).eqNullSafe(F.col("_value")), "left").drop("_value")
            .fillna(0.0, subset=[f"_{attribute}"])
        )
    fitted = fitted.checkpoint()

    def share_of(attribute: str) -> Column:
        return F.sum("weight").over(Window.partitionBy(attribute))

    before = float("inf")
    for _ in range(0, max_rounds, rounds_per_job):
        for _ in range(rounds_per_job):
            for attribute in targets:
                current = share_of(attribute)
                wanted = F.when(current > 0, F.col("weight") * F.col(f"_{attribute}") / current).otherwise(0.0)
                fitted = fitted.withColumn("weight", F.least(wanted, F.col("room")))
        fitted = fitted.checkpoint()
        off = [F.max(F.abs(F.col(f"_now_{a}") - F.col(f"_{a}"))) for a in targets]
        now = fitted.select("*", *(share_of(a).alias(f"_now_{a}") for a in targets))
        worst = now.agg(F.greatest(*off, F.lit(0.0))).first()[0]
        if worst is None or worst <= tolerance or before - worst <= tolerance / 10:
            break
        before = worst
    return fill(fitted.drop(*(f"_{a}" for a in targets)), "weight", "room")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_documents(
    documents: DataFrame,
    attributes: Mapping[str, Column],
    *,
    targets: Mapping[str, DataFrame] | None = None,
    exponent: float = 0.7,
    token_share: float = 0.25,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
) -> DataFrame:
    """The sampled documents, with all their columns and ``sampling_probability``.

    ``attributes`` names the columns to balance and how each is computed. Without ``targets`` their
    shares are the corpus's own, tempered by ``exponent``. The sample is expected to have
    ``token_share`` of the corpus's tokens, however scarce some values are. Where a value or a
    combination has too few tokens for its target, all its texts are kept and the others make up
    for what is missing. Probabilities are broadcast after a size check, so texts stay where they
    are. An input column named ``sampling_probability`` is replaced. The draw depends on the
    identifier and ``seed`` alone, so a rerun or a lost executor gives the same sample. Texts without
    words do not count and are left out, and so are values with a target of 0. NULL attributes are
    values like any other. Documents with equal identifiers are drawn together; NULL identifiers too.
    """
    names = [f"_mix_{a}" for a in attributes]
    marked = documents.withColumns(
        {**{n: a for n, a in zip(names, attributes.values())}, "_mix_tokens": word_count(F.col(text_column))}
    )
    cells = (
        marked.where(F.col("_mix_tokens") > 0).groupBy(*names).agg(F.sum("_mix_tokens").alias("tokens")).checkpoint()
    )
    goals = {
        n: targets[a].withColumnRenamed(a, n) if targets else tempered_shares(cells, n, exponent)
        for n, a in zip(names, attributes)
    }
    fitted = rake(cells, goals, token_share=token_share)
    chances = fitted.select(
        *(F.col(n).alias(f"{n}_of") for n in names), (F.col("weight") / F.col("room")).alias("sampling_probability")
    ).where(F.col("sampling_probability") > 0)
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(1 << 53)) / float(1 << 53))
    same_cell = F.lit(True)
    for n in names:
        same_cell = same_cell & F.col(n).eqNullSafe(F.col(f"{n}_of"))
    return (
        marked.where(F.col("_mix_tokens") > 0).join(stored(chances, "mixing"), same_cell)
        .where(draw < F.col("sampling_probability"))
        .select(*(F.col(c) for c in documents.columns if c != "sampling_probability"), "sampling_probability")
    )


def topic_of(text: Column, topics: Sequence[tuple[str, str]]) -> Column:
    """The first topic whose pattern the text matches, else ``general``."""
    found = F.lit("general")
    for name, pattern in reversed(topics):
        found = F.when(text.rlike(pattern), F.lit(name)).otherwise(found)
    return found
