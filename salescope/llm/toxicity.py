"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: letters that look alike, digits and signs that stand for letters, and
accents all become one plain letter, and everything else becomes a blank. The lexicon holds
beginnings of folded words. It is learned from labelled texts and joined to a small general list.
Hits inside an exception phrase do not count. The summed weight is normalised by the length of
the text and turned into a probability by a one-variable logistic regression.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.session import run_folder

#: General insults that count before anything is learned.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
#: Harmless phrases that contain an insult.
EXCEPTIONS = ("clown fish", "clownfish", "trash can", "trash bag", "trash bin", "sore loser")
#: Cyrillic, Greek and other signs, each with the Latin letter it is mistaken for.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԝ": "w", "һ": "h", "ӏ": "l",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "ɡ": "g", "ß": "s", "ø": "o", "ł": "l", "đ": "d", "æ": "a", "œ": "o",
}
#: Digits and signs written for letters; i and l share a sign, so l is folded to i everywhere.
SUBSTITUTES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "i", "l": "i",
}


class _Folding(dict):
    """Character table for ``str.translate``, filled as characters are met."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        plain = unicodedata.normalize("NFKD", char).lower()
        if plain and unicodedata.combining(plain[0]) or unicodedata.category(char) in ("Cf", "Mn"):
            folded = ""
        else:
            plain = LOOKALIKES.get(plain[:1], plain[:1])
            plain = SUBSTITUTES.get(plain, plain)
            folded = plain if plain.isalpha() else " "
        self[code] = folded
        return folded


_FOLDING = _Folding()


def fold(text: str) -> str:
    """The text in folded letters, with a blank before the first word.

    A sign at the end of a word, as in ``loser!``, may add a letter there; the lexicon matches
    beginnings of words, so this does no harm.
    """
    return " " + text.translate(_FOLDING)


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float
    intercept: float

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for pattern, weight in self.weights.items():
            machine.add_word(pattern, (len(pattern), weight))
        for phrase in self.exceptions:
            machine.add_word(fold(phrase), (len(fold(phrase)), None))
        machine.make_automaton()
        return machine

    def probability(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * density, -50, 50)))


def density(texts: Iterable[str], machine: ahocorasick.Automaton) -> list[float]:
    """Summed weight of the hits of each text, divided by the square root of its number of words."""
    found = []
    for text in texts:
        folded = fold(text)
        hits = list(machine.iter(folded)) if len(machine) else []
        spared = [(end - size, end) for end, (size, weight) in hits if weight is None]
        total = sum(
            weight
            for end, (size, weight) in hits
            if weight is not None and not any(a <= end - size and end <= b for a, b in spared)
        )
        found.append(total / math.sqrt(8 + len(folded.split())))
    return found


def _beginnings(text: str, longest: int) -> Counter[str]:
    """How many words start with each beginning; the empty one stands for all words."""
    words = fold(text).split()
    found = Counter(" " + w[:k] for w in words for k in range(3, min(len(w), longest) + 1))
    found[""] = len(words)
    return found


def learn_lexicon(
    texts: DataFrame, *, min_texts: int = 6, min_evidence: float = 24.0, longest: int = 9, max_entries: int = 20_000
) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their log-odds as weights.

    ``texts`` has columns text and label. An entry must occur in ``min_texts`` toxic texts, and its
    share of their words must exceed its share of clean texts' words with a log-likelihood ratio
    of at least ``min_evidence``; shares of words do not favour what long texts hold by chance. Among
    beginnings found in the same texts only the longest is kept, and none that extends another entry.
    """

    def counted(kept: set[str] | None):
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            holding: Counter[str] = Counter()
            words: Counter[str] = Counter()
            for batch in batches:
                for text in batch["text"]:
                    found = _beginnings(text, longest)
                    if kept is not None:
                        found = {part: found[part] for part in found.keys() & kept}
                    holding.update(found.keys())
                    words.update(found)
            yield pd.DataFrame([(part, n, words[part]) for part, n in holding.items()], columns=["part", "texts", "words"])

        return count

    def by_part(label: int, kept: set[str] | None) -> DataFrame:
        rows = texts.where(F.col("label") == label).select("text").mapInPandas(counted(kept), "part string, texts long, words long")
        return rows.groupBy("part").agg(F.sum("texts").alias("texts"), F.sum("words").alias("words"))

    frequent = by_part(1, None).where(F.col("texts") >= min_texts).orderBy(F.desc("texts"), "part").limit(max_entries + 1).collect()
    holding = {row.part: row.texts for row in frequent}
    toxic = {row.part: row.words for row in frequent}
    clean = {row.part: row.words for row in by_part(0, set(toxic)).collect()}
    n_toxic, n_clean = toxic.pop("", 0), clean.pop("", 0)
    if not n_toxic or not n_clean:
        return {}
    extended = {p[:-1] for p in toxic if holding.get(p[:-1]) == holding[p]}
    weights: dict[str, float] = {}
    for part in sorted(toxic, key=len):
        a, b = toxic[part], clean.get(part, 0)
        share = n_toxic / (n_toxic + n_clean)
        evidence = 2 * a * math.log(a / (a + b) / share)
        odds = math.log((a + 0.5) / (n_toxic + 1)) - math.log((b + 0.5) / (n_clean + 1))
        covered = any(part[:k] in weights for k in range(3, len(part)))
        if part not in extended and not covered and evidence >= min_evidence and odds >= 3:
            weights[part] = odds
    return weights


def train(
    texts: DataFrame,
    *,
    lexicon: Iterable[str] = INSULTS,
    exceptions: Iterable[str] = EXCEPTIONS,
    general_weight: float = 5.0,
    steps: int = 50,
) -> ToxicityModel:
    """A model from labelled texts (columns text and label, both without NULL).

    The rows are written once to the shared folder, since training reads them several times.
    Without toxic or without clean texts, the general lexicon is used with a fixed calibration.
    """
    spark: SparkSession = texts.sparkSession
    folder = run_folder(spark, "toxicity")
    texts.write.parquet(folder)
    texts = spark.read.parquet(folder)
    weights = {fold(word): general_weight for word in lexicon} | learn_lexicon(texts)
    model = ToxicityModel(weights, tuple(exceptions), 8.0, -2.0)
    scored = texts.select("text", "label").mapInPandas(
        lambda batches, m=model: _densities(batches, m), "label int, x double"
    ).toPandas()
    x, y = scored["x"].to_numpy(), scored["label"].to_numpy()
    if len(set(y.tolist())) < 2:
        return model
    slope, intercept = 1.0, 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(slope * x + intercept, -30, 30)))
        w = p * (1 - p) + 1e-9
        gradient = np.array([((y - p) * x).sum() - 1e-2 * slope, (y - p).sum() - 1e-2 * intercept])
        curvature = np.array([[(w * x * x).sum() + 1e-2, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-2]])
        move = np.clip(np.linalg.solve(curvature, gradient), -2, 2)
        slope, intercept = slope + move[0], intercept + move[1]
        if abs(move).max() < 1e-6:
            break
    return ToxicityModel(weights, model.exceptions, float(slope), float(intercept))


def _densities(batches: Iterator[pd.DataFrame], model: ToxicityModel) -> Iterator[pd.DataFrame]:
    machine = model.automaton()
    for batch in batches:
        yield pd.DataFrame({"label": batch["label"], "x": density(batch["text"], machine)})


def toxic_probability(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic. NULL and empty texts have no hits and count as clean."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = model.automaton()
        for texts in batches:
            yield pd.Series(model.probability(np.array(density(texts, machine))))

    return F.pandas_udf(score, "double")(F.coalesce(text, F.lit("")))


def toxicity_scores(
    documents: DataFrame, model: ToxicityModel, *, threshold: float = 0.7, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, score, predicted) of every text, one row per input row."""
    scored = documents.select(F.col(id_column), toxic_probability(F.col(text_column), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel, *, threshold: float = 0.7, text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, whose toxicity stays below the threshold."""
    return documents.where(toxic_probability(F.col(text_column), model) < threshold)
