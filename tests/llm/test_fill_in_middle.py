"""Fill-in-the-middle texts against plain string slicing, and back."""

import hashlib

import pytest
from pyspark.sql import functions as F

from salescope.llm.fill_in_middle import MultibyteIndex, Sentinels, fill_in_middle, restored_text, summary

# Made-up texts: plain and multibyte ones, sentinels inside, parts of sentinels at the ends.
TEXTS = [None, "", "a", "é", "plain words", "<P", "S>", "holds <S> itself", "𝔘nicode ñandú 漢字 é ", "<" * 50, "ß𝄞" * 30_000, "x" * 400_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x", "y") for i in range(300)]
    return spark.createDataFrame(rows, "doc_id long, text string, output string, form string")


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted([h1 % (len(text) + 1), h2 % (len(text) + 1)])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return len(text), "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def test_outputs_equal_string_slicing_and_restore_the_text(docs):
    formed = fill_in_middle(docs).withColumn("restored", restored_text())
    found = {r.doc_id: r for r in formed.collect()}
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"} and len(found) == 300
    for i in range(300):
        row = found[i]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == expected(i, TEXTS[i % len(TEXTS)])
        assert row.restored == (TEXTS[i % len(TEXTS)] or "")


def test_summary_holds_digests_and_empty_tables_have_none(docs):
    row = summary(fill_in_middle(docs.where("doc_id = 4"))).first()
    assert row.output_sha256 == hashlib.sha256(expected(4, TEXTS[4])[4].encode()).hexdigest()
    assert row.restored_sha256 == hashlib.sha256(TEXTS[4].encode()).hexdigest()
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_null_identifiers_have_a_result(docs):
    assert fill_in_middle(docs.withColumn("doc_id", F.lit(None).cast("long"))).select("n").count() == 300


@pytest.mark.parametrize("text", [t or "" for t in TEXTS[:10]])
def test_positions_convert_both_ways(text):
    index = MultibyteIndex(text.encode())
    for i in range(len(text) + 1):
        assert index.to_bytes(i) == len(text[:i].encode())
        assert index.to_chars(len(text[:i].encode())) == i


@pytest.mark.parametrize("marks", [("a", "a", "b"), ("", "a", "b"), ("<a", "a<", "b"), ("<a>", "a", "b")])
def test_sentinels_that_could_be_misread_are_refused(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks)
