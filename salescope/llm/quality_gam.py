"""Text quality by a generalised additive model with pairwise interactions.

Every text is reduced to a few statistics. The model is a sum of lookup tables: one per statistic
and one per chosen pair. Boosting visits the statistics in turn, and each visit adds a shallow
tree over that statistic's bins to its table; the pairs are boosted the same way on what is left.
A score is the sum of the looked-up values, so scoring a batch takes a few vector additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "words", "word_length", "distinct_words", "repeated_neighbours", "distinct_triples", "symbols", "upper_words",
    "digits", "exclamations", "separators", "words_per_line", "repeated_lines", "full_stops",
)


def text_statistics(text: str) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one text; all 0 for a text without words."""
    words = text.split()
    n = len(words)
    if not n:
        return (0.0,) * len(STATISTICS)
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    count = text.count
    return (
        n,
        sum(map(len, words)) / n,
        len(set(words)) / n**0.9,
        sum(map(eq, words, words[1:])) / n,
        len(set(zip(words, words[1:], words[2:]))) / max(1, n - 2),
        sum(map(count, "#*$%&<>{}=\\")) / n,
        sum(map(str.isupper, words)) / n,
        sum(map(count, "0123456789")) / n,
        count("!") / n,
        count("|") / n,
        n / len(lines),
        1 - len(set(lines)) / len(lines),
        count(".") / n,
    )


def statistics_of(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], dtype=float).reshape(-1, len(STATISTICS))


def _best_cut(gradient: np.ndarray, curvature: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and place of the best cut of ordered bins in two."""
    g, h = gradient.cumsum()[:-1], curvature.cumsum()[:-1]
    if not len(g):
        return 0.0, 0
    total_g, total_h = gradient.sum(), curvature.sum()
    gain = g**2 / (h + ridge) + (total_g - g) ** 2 / (total_h - h + ridge) - total_g**2 / (total_h + ridge)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _tree(gradient: np.ndarray, curvature: np.ndarray, ridge: float, depth: int) -> np.ndarray:
    """Values of a shallow tree over ordered bins."""
    gain, cut = _best_cut(gradient, curvature, ridge) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(gradient), gradient.sum() / (curvature.sum() + ridge))
    return np.concatenate(
        [_tree(gradient[part], curvature[part], ridge, depth - 1) for part in (slice(None, cut), slice(cut, None))]
    )


def _pair_tree(gradient: np.ndarray, curvature: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Gain and values of the best four-way split of a grid: a cut of the rows, then one of the columns on each side."""
    best, values = 0.0, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        gain, grid = 0.0, np.empty_like(gradient)
        for part in (slice(None, cut), slice(cut, None)):
            g, h = gradient[part].sum(0), curvature[part].sum(0)
            gain += _best_cut(g, h, ridge)[0] + g.sum() ** 2 / (h.sum() + ridge)
            grid[part] = _tree(g, h, ridge, 1)
        gain -= gradient.sum() ** 2 / (curvature.sum() + ridge)
        if gain > best:
            best, values = gain, grid
    return best, values


@dataclass(frozen=True)
class AdditiveModel:
    edges: tuple[np.ndarray, ...]
    coarse_edges: tuple[np.ndarray, ...]
    intercept: float
    tables: tuple[np.ndarray, ...]
    pairs: tuple[tuple[int, int, np.ndarray], ...]

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(values), self.intercept)
        for column, edges, table in zip(values.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, side="right")]
        for i, j, table in self.pairs:
            rows = np.searchsorted(self.coarse_edges[i], values[:, i], side="right")
            columns = np.searchsorted(self.coarse_edges[j], values[:, j], side="right")
            total += table[rows, columns]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def fit(
    values: np.ndarray,
    labels: np.ndarray,
    *,
    bins: int = 32,
    pair_bins: int = 8,
    rounds: int = 150,
    pair_rounds: int = 40,
    n_pairs: int = 6,
    rate: float = 0.1,
    ridge: float = 2.0,
) -> AdditiveModel:
    """The model of labelled statistics. With fewer than two classes it returns their share for every text."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    intercept = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        empty = tuple(np.array([]) for _ in STATISTICS)
        return AdditiveModel(empty, empty, intercept, tuple(np.zeros(1) for _ in STATISTICS), ())
    edges = tuple(_edges(c, bins) for c in values.T)
    coarse = tuple(_edges(c, pair_bins) for c in values.T)
    binned = [np.searchsorted(e, c, side="right") for e, c in zip(edges, values.T)]
    coarse_binned = [np.searchsorted(e, c, side="right") for e, c in zip(coarse, values.T)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(labels), intercept)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(tables):
            g, h = residuals()
            step = rate * _tree(
                np.bincount(binned[k], g, len(table)), np.bincount(binned[k], h, len(table)), ridge, 2
            )
            table += step
            total += step[binned[k]]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        cell = coarse_binned[i] * shape[1] + coarse_binned[j]
        g, h = residuals()
        return cell, *(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (g, h))

    gains = {(i, j): _pair_tree(*grid(i, j)[1:], ridge)[0] for i, j in combinations(range(len(tables)), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    pair_tables = {pair: np.zeros((len(coarse[pair[0]]) + 1, len(coarse[pair[1]]) + 1)) for pair in chosen}
    for _ in range(pair_rounds):
        for pair, table in pair_tables.items():
            cell, g, h = grid(*pair)
            step = rate * _pair_tree(g, h, ridge)[1]
            table += step
            total += step.ravel()[cell]
    return AdditiveModel(edges, coarse, intercept, tuple(tables), tuple((i, j, t) for (i, j), t in pair_tables.items()))


def train(texts: DataFrame, **options) -> AdditiveModel:
    """A model from labelled texts (columns text and label), whose number the caller has bounded.

    The statistics are computed where the texts are; only they and the labels reach the driver.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame(statistics_of(batch["text"]), columns=STATISTICS)
            yield out.assign(label=batch["label"].to_numpy())

    schema = ", ".join(f"{name} double" for name in STATISTICS) + ", label int"
    rows = texts.select("text", "label").mapInPandas(measure, schema).toPandas()
    rows = rows.sort_values(list(rows.columns))
    return fit(rows[list(STATISTICS)].to_numpy(float), rows["label"].to_numpy(float), **options)


def quality_scores(
    documents: DataFrame, model: AdditiveModel, *, threshold: float = 0.3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, score, predicted) of every text, one row per input row; NULL texts score as empty ones."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": model.probability(statistics_of(batch["text"]))})

    id_type = documents.schema[id_column].dataType.simpleString()
    scored = documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).mapInPandas(score, f"id {id_type}, score double")
    return scored.select(F.col("id").alias(id_column), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
