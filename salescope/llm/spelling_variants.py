"""Spelling variants: words one code point apart, and the common spelling that each most likely means.

Every word is closed by a terminator and turned into all its rotations. An edit can then always be
brought to the end of a rotation. What stands before it is a prefix that both words share: two words
that differ in one character share a rotation but for its last character, and a word with one
character more shares such a prefix with a whole rotation of the shorter word. Grouping the
rotations by that prefix, which Spark does by hashing or sorting, brings all near words together.

A group holds at most one word per character of the alphabet and one shorter word, so no group
grows with the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.joins import checkpointed

#: Runs of unaccented and accented Latin letters.
LATIN_WORD = "[A-Za-zÀ-ÿ]+"

#: Closes a word; stands in no word.
TERMINATOR = "\n"


def lower_ascii(text: str) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(
    documents: DataFrame,
    *,
    text_column: str = "text",
    pattern: str = LATIN_WORD,
    min_length: int = 6,
    min_count: int = 5,
    words_in_memory: int = 500_000,
) -> DataFrame:
    """(word, n) of all words of at least ``min_length`` code points that occur ``min_count`` times.

    Words are the maximal runs of ``pattern`` with A-Z in lower case. Each task adds up its own words
    and passes them on whenever it holds ``words_in_memory`` different ones. NULL texts have none.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = re.compile(pattern).findall
        held: Counter[str] = Counter()

        def passed_on() -> pd.DataFrame:
            long_enough = [(w, n) for w, n in held.items() if len(w) >= min_length]
            return pd.DataFrame(long_enough, columns=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                held.update(find(lower_ascii(text)))
                if len(held) >= words_in_memory:
                    yield passed_on()
                    held.clear()
        yield passed_on()

    texts = documents.select(F.col(text_column).alias("text")).where(F.col("text").isNotNull())
    found = texts.mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _rotations() -> Column:
    """An entry for every prefix under which a word can meet its near words.

    ``edited`` entries leave out the character at which the rotation ends. ``longer`` marks those that
    stand for the word with that character removed; of equal neighbouring characters only the last
    one counts, since removing any of them gives the same shorter word. The other entries are whole
    rotations, under which the word meets those with one character more.
    """
    length = F.length("word")

    def at(i: Column) -> Column:
        before, char, after = F.substring("word", F.lit(1), i - 1), F.substring("word", i, F.lit(1)), F.substring("word", i + 1, length)
        edited = F.struct(
            F.concat(after, F.lit(TERMINATOR), before).alias("key"), F.lit(True).alias("edited"),
            (char != F.substring("word", i + 1, F.lit(1))).alias("longer"),
        )
        return edited

    def whole(i: Column) -> Column:
        rotated = F.concat(F.substring("word", i + 1, length), F.lit(TERMINATOR), F.substring("word", F.lit(1), i))
        return F.struct(rotated.alias("key"), F.lit(False).alias("edited"), F.lit(False).alias("longer"))

    return F.concat(F.transform(F.sequence(F.lit(1), length), at), F.transform(F.sequence(F.lit(0), length), whole))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) of every ordered pair of words that differ by exactly one inserted,
    deleted or replaced code point. ``words`` has distinct (word, n) without NULLs."""
    entries = words.select("word", "n", F.explode(_rotations()).alias("at")).select("word", "n", "at.*")
    groups = (
        entries.groupBy("key").agg(F.collect_list(F.struct("word", "n", "edited", "longer")).alias("members"))
        .where(F.size("members") > 1)
    )
    sides = groups.select(F.explode("members").alias("a"), "members").select(
        "a",
        F.explode(
            F.filter(
                "members",
                lambda b: (F.col("a.edited") & b.edited & (F.col("a.word") != b.word))
                | (F.col("a.longer") & ~b.edited) | (~F.col("a.edited") & b.longer),
            )
        ).alias("b"),
    )
    return sides.select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))


def spelling_forms(words: DataFrame, *, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of ``words``, which has distinct (word, n).

    A word's ``form`` is the commonest of its near words, the first in code-point order among equals,
    if it occurs at least ``ratio`` times as often as the word; else NULL. ``root`` is where the forms
    of forms end: the word itself if it has none.
    """
    if ratio < 2:
        raise ValueError("a form must be commoner than its word, or forms would not end")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    judged = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.rank") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n"))).alias("best"),
    )
    judged = checkpointed(judged.select("word", "n", "n_near", "best.form", "best.form_n"))
    roots = _ends(judged.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _ends(steps: DataFrame) -> DataFrame:
    """(word, root): where the steps from each word end. Every round doubles how far a root lies ahead."""
    steps = checkpointed(steps)
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        steps = moved.select("word", "root")
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return steps
