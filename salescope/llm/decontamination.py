"""Benchmark passages found in a corpus by latent semantic retrieval, then checked word by word.

Benchmark items and stretches of documents become TF-IDF vectors over the benchmark's own
vocabulary. A randomised singular value decomposition of the corpus's vectors, computed where the
texts are, gives a small latent space. Stretches whose latent vector is close to an item's are
candidates. A candidate counts if it holds enough of the item's words in the same order, and
enough of its answer too, so reworded copies are found as well. Items with too few telling words
for a latent vector are searched for word by word in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import run_folder

#: ASCII punctuation and control characters become blanks; bytes of other characters stay.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() or b == ord("_") else 32 for b in range(256))
#: Words in half a stretch; stretches overlap by half.
HALF = 16
#: Tasks that share the counted pairs of words; each sends one matrix to the driver.
FIT_TASKS = 8


def words_of(text: str | None) -> list[bytes]:
    """The lower-case words of a text, as UTF-8."""
    return text.lower().encode().translate(_LETTERS).split() if text else []


class Sequence:
    """A list of words that other lists are compared with; each word has a bit."""

    def __init__(self, words: list[bytes]):
        self.size = len(words)
        self.places: dict[bytes, int] = {}
        for i, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def common_subsequence(self, words: list[bytes]) -> int:
        """Length of the longest common subsequence with ``words``."""
        full = row = (1 << self.size) - 1
        for word in words:
            if match := self.places.get(word):
                both = row & match
                row = ((row + both) | (row - both)) & full
        return self.size - row.bit_count()

    def shared(self, words: list[bytes]) -> int:
        """An upper bound of ``common_subsequence``: how many of the own words occur in ``words``."""
        return sum(self.places[word].bit_count() for word in self.places.keys() & set(words))


@dataclass(frozen=True)
class Items:
    """A block of benchmark items."""

    ids: list
    words: list[list[bytes]]
    answers: list[list[bytes]]


@dataclass(frozen=True)
class LatentSpace:
    #: Place of each word that has a weight.
    vocabulary: dict[bytes, int]
    #: Latent vector of each of these words, times its inverse document frequency.
    terms: np.ndarray
    #: Unit latent vectors of the items.
    items: np.ndarray


def _halves(text: str, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, int]:
    """Vocabulary indexes of a text's words, the half stretch of each, and the number of halves."""
    words = words_of(text)
    found = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
    at = np.flatnonzero(found >= 0)
    return found[at], at // HALF, len(words) // HALF + 1


def _stretches(texts: list[str], vocabulary: dict[bytes, int], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Latent vectors of the stretches with any known word, and the text and half where each begins."""
    parts = [_halves(text, vocabulary) for text in texts]
    offsets = np.cumsum([0, *(n + 1 for _, _, n in parts)])
    words = np.concatenate([p[0] for p in parts])
    halves = np.concatenate([p[1] + o for p, o in zip(parts, offsets)])
    if not len(words):
        return np.zeros((0, terms.shape[1]), np.float32), *np.zeros((2, 0), int)
    cuts = np.flatnonzero(np.diff(halves, prepend=-1))
    sums, where, sizes = terms[words[cuts]], halves[cuts], np.diff(cuts, append=len(words))
    for place in range(1, sizes.max()):
        longer = np.flatnonzero(sizes > place)
        sums[longer] += terms[words[cuts[longer] + place]]
    followed = np.flatnonzero(np.diff(where) == 1)
    vectors = sums.copy()
    vectors[followed] += sums[followed + 1]
    owner = np.searchsorted(offsets, where, side="right") - 1
    return vectors, owner, where - offsets[owner]


def _word_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(a, b, n) sums over the texts: how often words ``a`` <= ``b`` of the vocabulary share a half stretch.

    ``n`` is the sum of the products of their counts in each half, over the texts that are ``fitted``. Rows with
    ``b`` = -1 have the number of all texts with word ``a``, and that of all texts if ``a`` is -1 too.
    """
    known, size = documents.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 5_000):
                part = batch.iloc[at : at + 5_000]
                texts = [_halves(text, known.value) for text in part["text"]]
                words = np.concatenate([t[0] for t in texts]).astype(np.int64)
                owner = np.repeat(np.arange(len(texts)), [len(t[0]) for t in texts])
                held, n_texts = np.unique(np.unique(owner * size + words) % size, return_counts=True)
                yield pd.DataFrame({"a": [-1, *held], "b": -1, "n": [len(texts), *n_texts]})
                halves = np.concatenate([t[1] for t in texts]) + np.cumsum([0, *(t[2] for t in texts)])[owner]
                chosen = part["fitted"].to_numpy(bool)[owner]
                words, halves, codes = words[chosen], halves[chosen], []
                for lag in range(min(HALF, len(words))):
                    first = np.flatnonzero(halves[lag:] == halves[: len(halves) - lag])
                    one, other = words[first], words[first + lag]
                    codes.append(np.minimum(one, other) * size + np.maximum(one, other))
                    if lag:
                        # Two places of one word are a pair in either order.
                        codes.append((one * size + other)[one == other])
                if codes:
                    pairs, n = np.unique(np.concatenate(codes), return_counts=True)
                    yield pd.DataFrame({"a": pairs // size, "b": pairs % size, "n": n})

    return documents.mapInPandas(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def latent_space(
    documents: DataFrame, items: Items, *, rank: int = 128, fit_texts: int | None = None, common_share: float = 0.1, seed: int = 0
) -> LatentSpace:
    """The latent space of the corpus's TF-IDF halves, by randomised singular value decomposition.

    Word frequencies and directions come from all texts, in one pass that counts which words share a half
    stretch, and from the items. Only if ``fit_texts`` is given are the directions fitted on about that many
    texts. Words in more than ``common_share`` of the texts say nothing about a passage and get no weight.
    """
    spark, every = documents.sparkSession, sorted({word for words in items.words for word in words})
    fitted = F.lit(True)
    if fit_texts is not None:
        fitted = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < int(1e6 * fit_texts / max(1, documents.count()))
    folder = run_folder(spark, "decontamination")
    _word_counts(documents.select("text", fitted.alias("fitted")), {word: i for i, word in enumerate(every)}).write.parquet(folder)
    counted = spark.read.schema("a int, b int, n long").parquet(folder)
    n_with = {row.a: row.n for row in counted.where("b = -1").collect()}
    n_texts, frequencies = n_with.get(-1, 0), np.array([n_with.get(i, 0) for i in range(len(every))])
    rare = frequencies <= max(common_share * n_texts, 5)
    weights = np.log((1 + n_texts) / (1 + frequencies))[rare] + 1e-3
    vocabulary = {every[i]: k for k, i in enumerate(np.flatnonzero(rare))}
    size = len(vocabulary)
    known_words = (np.array([vocabulary[w] for w in words if w in vocabulary], np.int64) for words in items.words)
    own = [np.unique(words, return_counts=True) for words in known_words]
    if not size:
        return LatentSpace({}, np.zeros((0, 1), np.float32), np.zeros((len(items.ids), 1), np.float32))
    pairs = counted.where("b >= 0").coalesce(FIT_TASKS)
    places = np.where(rare, np.cumsum(rare) - 1, -1)

    def squared(directions: np.ndarray) -> np.ndarray:
        """The items' and the texts' matrix, transposed, times itself, times ``directions``."""
        weighted = directions * weights[:, None]
        sent = spark.sparkContext.broadcast((places, weighted.astype(np.float32)))

        def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            places, weighted = sent.value
            total = np.zeros(weighted.shape, np.float32)
            for batch in batches:
                a, b, n = places[batch["a"]], places[batch["b"]], batch["n"].to_numpy(np.float32)[:, None]
                both = (a >= 0) & (b >= 0)
                np.add.at(total, a[both], n[both] * weighted[b[both]])
                both &= a != b
                np.add.at(total, b[both], n[both] * weighted[a[both]])
            yield pd.DataFrame({"part": [total.tobytes()]})

        parts = pairs.mapInPandas(multiply, "part binary").toLocalIterator()
        total = np.zeros(directions.shape)
        for row in parts:
            total += np.frombuffer(row.part, np.float32).reshape(directions.shape)
        for words, counts in own:
            total[words] += np.outer(counts, counts @ weighted[words])
        return weights[:, None] * total

    start = np.random.default_rng(seed).standard_normal((size, min(rank, size)))
    basis = np.linalg.qr(squared(start))[0]
    values, vectors = np.linalg.eigh(basis.T @ squared(basis))
    basis = (basis @ vectors)[:, values > 1e-9 * values[-1]]
    terms = (basis * weights[:, None]).astype(np.float32)
    return LatentSpace(vocabulary, terms, _unit(np.array([counts @ terms[words] for words, counts in own])).astype(np.float32))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)


def _verbatim(words: list[bytes], items: Items, anchors: dict[bytes, list[int]]) -> Iterator[tuple[int, list[bytes]]]:
    """Every place where a text holds all words of an item in a row: the item, and the words around it.

    ``anchors`` has the items to search for by one of their words.
    """
    held = anchors.keys() & set(words)
    joined = b" %b " % b" ".join(words) if held else b""
    for item in (i for word in held for i in anchors[word]):
        wanted, size = b" %b " % b" ".join(items.words[item]), len(items.words[item])
        at = joined.find(wanted)
        while at >= 0:
            first = joined.count(b" ", 0, at)
            yield item, words[max(0, first - 2 * HALF) : first + size + 2 * HALF]
            at = joined.find(wanted, at + 1)


def _matches(
    documents: DataFrame,
    items: Items,
    space: LatentSpace,
    min_cosine: float,
    min_overlap: float,
    min_answer: float,
    min_item_words: int,
    id_type: str,
    item_type: str,
) -> DataFrame:
    anchors: dict[bytes, list[int]] = {}
    for i, own in enumerate(items.words):
        if len(space.vocabulary.keys() & set(own)) < min_item_words:
            anchors.setdefault(max(own, key=len), []).append(i)
    long = np.array([len(own) >= min_item_words for own in items.words])
    space = replace(space, items=space.items * long[:, None].astype(np.float32))
    sent = documents.sparkSession.sparkContext.broadcast((items, space))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, space = sent.value
        wanted, answers = [Sequence(w) for w in items.words], [Sequence(a) for a in items.answers]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                texts, keys = part["text"].tolist(), part["id"].tolist()
                vectors, owner, half = _stretches(texts, space.vocabulary, space.terms)
                cosines = _unit(vectors) @ space.items.T
                best: dict[tuple[int, int], tuple[float, float]] = {}
                words: dict[int, list[bytes]] = {}
                for k, item in zip(*np.nonzero(cosines >= min_cosine)):
                    text = owner[k]
                    if text not in words:
                        words = {text: words_of(texts[text])}
                    start, size = half[k] * HALF, wanted[item].size
                    near = words[text][max(0, start - size) : start + 2 * HALF + size]
                    if wanted[item].shared(near) < min_overlap * size:
                        continue
                    overlap = wanted[item].common_subsequence(near) / size
                    answer = answers[item]
                    if overlap >= min_overlap and answer.common_subsequence(near) >= min_answer * answer.size:
                        best[text, item] = max(best.get((text, item), (0.0, 0.0)), (overlap, float(cosines[k, item])))
                for text in range(len(texts)) if anchors else ():
                    for item, near in _verbatim(words_of(texts[text]), items, anchors):
                        if answers[item].common_subsequence(near) >= min_answer * answers[item].size:
                            best[text, item] = (1.0, best.get((text, item), (0.0, None))[1])
                yield pd.DataFrame(
                    [(keys[t], items.ids[i], overlap, cosine) for (t, i), (overlap, cosine) in best.items()],
                    columns=["id", "item", "overlap", "cosine"],
                ).astype({"cosine": float})

    return documents.mapInPandas(search, f"id {id_type}, item {item_type}, overlap double, cosine double")


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    min_cosine: float = 0.42,
    min_overlap: float = 0.6,
    min_answer: float = 0.5,
    answer_column: str | None = None,
    answer_words: int = 6,
    min_item_words: int = 8,
    block_items: int = 2_000,
    fit_texts: int | None = None,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """(document id, item id, overlap, cosine) for every document that holds a benchmark item.

    ``overlap`` is the share of the item's words found in order in one place of the document. The
    answer is the text of ``answer_column`` or, without one, the item's last ``answer_words``
    words. All documents are searched for all items. The items are taken in blocks of about
    ``block_items``, which bounds what is broadcast. The latent space is fitted on all documents,
    or on about ``fit_texts`` of them if that is given, and on the items. Items with fewer than ``min_item_words`` different
    words that are rare enough to have a weight are also searched for verbatim; ``cosine`` is NULL
    if only that found them. Items of fewer words in all are searched for verbatim only, as a
    reworded copy cannot be told from chance. An item of one or two words matches every text that
    has them in a row. NULL texts hold nothing and match nothing.
    An empty benchmark gives an empty result.
    """
    id_type, item_type = (d.schema[c].dataType.simpleString() for d, c in ((documents, id_column), (benchmark, item_column)))
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    chosen = benchmark.select(
        F.col(item_column).alias("id"), F.col(text_column).alias("text"),
        (F.col(answer_column) if answer_column else F.lit(None).cast("string")).alias("answer"),
    ).where(F.col("text").isNotNull())
    blocks = -(-chosen.count() // block_items)
    found = None
    for block in range(blocks):
        rows = chosen.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        rows = [(r.id, words_of(r.text), words_of(r.answer)) for r in rows]
        rows = [r for r in rows if r[1]]
        if not rows:
            continue
        ids, words, answers = map(list, zip(*rows))
        items = Items(ids, words, [a or w[-answer_words:] for a, w in zip(answers, words)])
        space = latent_space(texts.select("text"), items, fit_texts=fit_texts)
        part = _matches(texts, items, space, min_cosine, min_overlap, min_answer, min_item_words, id_type, item_type)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = documents.sparkSession.createDataFrame([], f"id {id_type}, item {item_type}, overlap double, cosine double")
    return found.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "overlap", "cosine")
