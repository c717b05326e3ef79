"""Near-duplicate vectors against comparing all pairs."""

import numpy as np
import pytest

from salescope.llm.vector_join import near_vectors

SCHEMA = "vec_id long, embedding array<float>, links string, component string"


def vectors() -> dict[int, list | None]:
    """Made-up vectors: scattered ones, a large and several small groups of near copies, a chain, equal and unusable ones."""
    drawn = np.random.default_rng(5)
    rows = list(drawn.normal(size=(300, 16)))
    for size in (150, 2, 2, 5):
        centre = drawn.normal(size=16)
        rows += [(centre + 0.03 * drawn.normal(size=16)) * drawn.uniform(0.1, 9) for _ in range(size)]
    rows += [np.r_[np.cos(0.25 * i), np.sin(0.25 * i), np.zeros(14)] for i in range(12)]
    rows += [rows[0]] * 40 + [rows[300]] * 3
    rows = [r.astype(np.float32).tolist() for r in rows]
    rows += [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0] * 3]
    order = drawn.permutation(len(rows))
    return {int(i): row for i, row in zip(order, rows)}


def expected(rows):
    good = {i: np.array(v, float) for i, v in rows.items() if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(good))
    units = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    names = ids.copy()
    while True:
        lower = np.minimum(names, np.where(linked, names, ids.max()).min(1))
        if (lower == names).all():
            break
        names = lower
    found = dict(zip(ids.tolist(), zip(linked.sum(1).tolist(), names.tolist())))
    return {i: found.get(i, (0, i)) for i in rows}


@pytest.mark.parametrize("n_blocks, group_rows", [(4, 50_000), (4, 60), (1, 50_000), (16, 100)])
def test_links_and_classes_equal_brute_force(spark, n_blocks, group_rows):
    rows = vectors()
    frame = spark.createDataFrame([(i, v, "x", "y") for i, v in rows.items()], SCHEMA)
    found = near_vectors(frame, n_blocks=n_blocks, group_rows=group_rows).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_tables_without_usable_vectors(spark):
    frame = spark.createDataFrame([(1, None), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, near_vectors(frame).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert near_vectors(frame.limit(0)).count() == 0
