"""Results over made-up tables, compared pair by pair with plain code."""

import random
from collections import defaultdict

import numpy as np
import pytest

from salescope.llm import decontamination, jaccard_join, mixing


def rows(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def edited(words, share, chance):
    """``words`` with about ``share`` of them replaced."""
    return [f"new{chance.randrange(10**6)}" if chance.random() < share else w for w in words]


def test_similar_texts_of_all_sizes_and_chains_of_links(spark):
    chance, texts = random.Random(5), []
    for size in (3, 4, 7, 12, 20, 33, 60, 90, 150, 260, 400, 700, 1_500):
        words = [f"w{chance.randrange(10**6)}" for _ in range(size)]
        texts += [words, *(edited(words, share, chance) for share in (0.005, 0.01, 0.02, 0.03, 0.05))]
        texts += [words[: -max(1, size * cut // 100)] for cut in (5, 10, 14, 16, 20, 26)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = rows(jaccard_join.jaccard_components(docs, width=4, percent=85, block_sets=5))
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} for w in texts]
    links = defaultdict(set)
    for a, mine in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if 100 * len(mine & other) >= 85 * len(mine | other):
                links[a].add(b)
                links[b].add(a)
    chained = 0
    for a in range(len(sets)):
        reached, ahead = {a}, [a]
        while ahead:
            new = links[ahead.pop()] - reached
            reached |= new
            ahead += new
        chained += len(reached) > 1 + len(links[a])
        assert (found[a].n_links, found[a].component_id) == (len(links[a]), min(reached))
    assert chained > 20


@pytest.mark.parametrize("fit_texts", [5_000, 40])
def test_reworded_benchmark_items_are_found(spark, fit_texts):
    chance = random.Random(9)
    vocabulary = [f"v{i}" for i in range(4_000)]
    weights = [1 / (i + 10) for i in range(len(vocabulary))]

    def text(n):
        return chance.choices(vocabulary, weights, k=n)

    items = [text(chance.randrange(25, 120)) for _ in range(60)]
    docs, planted = [text(chance.randrange(50, 500)) for _ in range(600)], set()
    for doc in range(0, 600, 3):
        item, at = chance.randrange(len(items)), chance.randrange(len(docs[doc]))
        docs[doc][at:at] = edited(items[item], chance.choice([0, 0.1, 0.2, 0.25]), chance)
        planted.add((doc, item))
    wanted = set()
    for doc, item in planted:
        own = decontamination.Sequence(items[item])
        answer = decontamination.Sequence(items[item][-6:])
        if own.common_subsequence(docs[doc]) >= 0.6 * own.size and answer.common_subsequence(docs[doc]) >= 3:
            wanted.add((doc, item))
    found = decontamination.benchmark_matches(
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(items)], "item_id long, text string"),
        fit_texts=fit_texts,
    )
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert len(pairs & wanted) >= 0.95 * len(wanted) and len(wanted) > 150
    assert len(pairs - planted) <= 2


def test_raked_weights_equal_plain_fitting(spark):
    chance = random.Random(3)
    tokens = {(s, lang): chance.randrange(1_000, 9_000) for s in "abcd" for lang in ("en", "es", None)}
    goals = [{"a": 0.4, "b": 0.3, "c": 0.2, "d": 0.1}, {"en": 0.5, "es": 0.3, None: 0.2}]
    weights = {cell: n / sum(tokens.values()) for cell, n in tokens.items()}
    for _ in range(200):
        for k, goal in enumerate(goals):
            now = {value: sum(w for cell, w in weights.items() if cell[k] == value) for value in goal}
            weights = {cell: w * goal[cell[k]] / now[cell[k]] for cell, w in weights.items()}
    cells = spark.createDataFrame([(*cell, n) for cell, n in tokens.items()], "source string, lang string, tokens long")
    targets = {
        name: spark.createDataFrame(list(goal.items()), f"{name} string, share double") for name, goal in zip(("source", "lang"), goals)
    }
    fitted = mixing.rake(cells, targets, token_share=0.05).collect()
    assert len(fitted) == len(tokens)
    assert all(abs(r.weight - weights[r.source, r.lang]) < 1e-3 for r in fitted)


def test_latent_space_is_fitted_on_every_text(spark):
    # The directions equal those of the full matrix of made-up texts, one of which alone links two words.
    chance = random.Random(4)
    texts = [" ".join(f"v{chance.randrange(60)}" for _ in range(16)) for _ in range(6_000)]
    texts[4_321] = " ".join(["left", "right"] * 8)
    words = [[b"left"], [b"right"], [b"v1", b"v2"]]
    items = decontamination.Items([0, 1, 2], words, words)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    space = decontamination.latent_space(docs, items, common_share=1.0)
    order = sorted(space.vocabulary, key=space.vocabulary.get)
    held = np.array([[t.split().count(w.decode()) for w in order] for t in texts], float)
    weights = np.log((1 + len(texts)) / (1 + (held > 0).sum(0))) + 1e-3
    own = np.array([[w.count(v) for v in order] for w in words], float)
    both = np.vstack([held, own]) * weights
    vectors = np.linalg.eigh(both.T @ both)[1]
    # Eigenvectors have no sign, so the columns are compared by size.
    assert np.allclose(np.abs(space.terms), np.abs(vectors * weights[:, None]), atol=1e-3)
