"""Every stage of the corpus pipeline over odd rows that are made up for the test."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, removed string, id string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark items for the stages that read them; some are NULL."""
    root = str(tmp_path_factory.mktemp("tables"))
    texts = [(i, f"you are utter scum {i}" if i % 4 == 0 else f"a calm day number {i} by the river") for i in range(400)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 4 == 0), 1) for i in range(400)] + [(None, 1, 0), (5_000, None, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{root}/labels.parquet")
    items = [(1, " ".join(f"item{i}" for i in range(30))), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs, empty and very long texts, copies, a repeated row, and columns named like results."""
    chance = random.Random(1)
    long = " ".join(f"w{chance.randrange(10**6)}" for _ in range(60_000))
    leak = "Before. " + " ".join(f"item{i}" for i in range(30)) + " after."
    plain = [" ".join(f"p{chance.randrange(10**6)}" for _ in range(60)) for _ in range(30)]
    texts = [None, "", " \n", "word", long, long + " end", leak, plain[0], plain[0], *plain]
    rows = [(i, t, None if i % 2 else "en", None if i % 3 else "web", None, 0.5, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no identifier here", None, None, None, None, None, None)], COLUMNS)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_odd_rows_and_empty_tables(spark, folder, odd, name, stage):
    left = stage(spark, odd, folder)
    found = [r.doc_id for r in left.collect()]
    assert set(odd.columns) <= set(left.columns)
    assert set(found) <= {r.doc_id for r in odd.collect()}
    if name == "near_duplicates":
        assert not {5, 8, 9} & set(found) and {0, 1, 2, 3, 4, 6, 7, 10} <= set(found)
    if name == "repeated_passages":
        assert len(found) == odd.count()
    if name == "benchmark_leaks":
        assert set(found) == {r.doc_id for r in odd.collect()} - {6}
    assert stage(spark, odd.limit(0), folder).count() == 0
