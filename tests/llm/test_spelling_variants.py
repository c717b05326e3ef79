"""Near words and common spellings against comparing every pair of words."""

import random
from collections import Counter

from salescope.llm.spelling_variants import near_words, spelling_forms, word_counts


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted([a, b], key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def vocabulary() -> dict[str, int]:
    drawn = random.Random(3)
    words = {"".join(drawn.choices("abé", k=drawn.randint(6, 8))): drawn.choice([1, 2, 5, 10, 60, 60, 400]) for _ in range(250)}
    return words | {"aaaaaa": 7, "aaaaaaa": 7, "baaaaaa": 900, "ÿnothing": 5}


def test_near_words_and_forms_equal_brute_force(spark):
    words = vocabulary()
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    pairs = Counter((r.word, r.near) for r in near_words(frame).collect())
    assert pairs == Counter((w, v) for w in words for v in near[w])

    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 5 * words[w] else None
    found = {r.word: r for r in spelling_forms(frame).collect()}
    assert len(found) == len(words) and any(forms[f] for f in forms.values() if f)
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert tuple(found[w]) == (w, forms[w], root, words[w], len(near[w]), words.get(forms[w]))


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Coffee-COFFEE coffee\tÉclairs éclairs " + "coffee " * 3, "short", "écl1airs", "coffee", "longest" * 20_000]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    for held in (500_000, 1):
        found = word_counts(docs, min_count=1, words_in_memory=held).collect()
        assert sorted(map(tuple, found)) == sorted([("coffee", 7), ("Éclairs", 1), ("éclairs", 1), ("longest" * 20_000, 1)])
    assert [r.word for r in word_counts(docs).collect()] == ["coffee"]


def test_empty_vocabulary_has_no_forms(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0
