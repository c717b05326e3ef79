"""Minimum-covariance-determinant estimates against trying every subset, and verdicts per group."""

from itertools import combinations

import numpy as np
import pytest

from salescope.llm.robust_outliers import judge_texts, robust_distances, robust_estimates


def smallest_determinant(points: np.ndarray, kept: int, floor: float) -> tuple[float, np.ndarray]:
    def estimate(some):
        return np.linalg.det(np.cov(points[list(some)].T, bias=True) + floor * np.eye(points.shape[1]))

    best = min(combinations(range(len(points)), kept), key=estimate)
    return estimate(best), points[list(best)].mean(0)


def test_estimates_equal_the_best_of_all_subsets(spark):
    drawn = np.random.default_rng(2)
    groups = {}
    for name in ("a", "b", None):
        points = drawn.normal(size=(12, 2)) @ [[1.0, 0.6], [0.0, 0.5]]
        points[:3] += [8, -6]
        groups[name] = points
    rows = spark.createDataFrame([(hash(g), float(x), float(y)) for g, ps in groups.items() for x, y in ps], "k long, x double, y double")
    found = {r.k: r for r in robust_estimates(rows, "k", ["x", "y"], floor=0.01).collect()}
    for name, points in groups.items():
        determinant, centre = smallest_determinant(points, 9, 0.01)
        row = found[hash(name)]
        assert row._n == 12 and row._det == pytest.approx(determinant, rel=1e-6)
        assert [row._m0, row._m1] == pytest.approx(centre.tolist())


def test_each_group_has_its_own_outliers(spark):
    drawn = np.random.default_rng(4)
    rows = [(f"{lang}{i}", lang, source, float(x + shift), float(y)) for lang, source, shift, n in
            [("en", "web", 0, 1_500), ("en", "books", 30, 1_500), ("en", None, 0, 3), (None, "web", -30, 300)]
            for i, (x, y) in enumerate(drawn.normal(size=(n, 2)))]
    # Usual in one group, far off in the other.
    rows += [("far", "en", "web", 30.0, 0.0), ("usual", "en", "books", 30.0, 0.0), ("lone", "xx", "y", 5.0, 5.0)]
    frame = spark.createDataFrame(rows, "name string, lang string, source string, x double, y double")
    found = robust_distances(frame, ["lang", "source"], ["x", "y"]).collect()
    assert len(found) == len(rows)
    distance = {r.name: r.distance2 for r in found}
    assert distance.pop("far") > 60 > 25 > max(distance.values())


def test_unlike_text_is_rejected_within_its_group(spark):
    drawn = np.random.default_rng(6)
    plain = [" ".join("".join(drawn.choice(list("abcdefgh"), drawn.integers(2, 9))) for _ in range(60)) for _ in range(200)]
    odd = " ".join(f"<{i}|$%#>" for i in range(60))
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate([*plain, odd])], "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in judge_texts(docs).where("not kept").collect()] == [200]
