"""Small invented rows for every text operator, compared with plain reference code."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm import (
    bwt_merge,
    byte_dedup,
    chat_render,
    decontamination,
    jaccard_join,
    mixing,
    passage_dedup,
    quality_gam,
    robust_outliers,
    token_counts,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, score string, removed string"
LONG = " ".join(f"word{i % 997} turns{i}" for i in range(3_000))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULLs, empty and very long texts, copies, near copies, and columns named like results."""
    near = LONG.split()
    near[500] = "changed"
    texts = [None, "", "   \n\t", "one", LONG, LONG, " ".join(near), "a b c d e f g h " * 40, "café ß <|endoftext|> 1234", LONG[:3_000] + " x"]
    return spark.createDataFrame([(i, t, None if i % 3 else "en", "s", "x", "y") for i, t in enumerate(texts)], SCHEMA)


def rows(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def test_token_counts_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = rows(token_counts.token_counts(docs, open(path, encoding="utf-8").read()))
    tokenizer = Tokenizer.from_file(path)
    for row in docs.collect():
        assert found[row.doc_id].n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False))
        assert found[row.doc_id].n_bytes == len((row.text or "").encode())


def test_tokens_of_a_very_long_word_are_counted(spark):
    from tokenizers import Tokenizer

    word = "".join(chr(97 + i * i % 26) for i in range(200_000))
    docs = spark.createDataFrame([(1, f"one {word}"), (2, f"two {word}"), (3, "three")], "doc_id long, text string")
    found = rows(token_counts.token_counts(docs, tokenizer_json()))
    tokenizer = Tokenizer.from_str(tokenizer_json())
    assert found[1].n_tokens == len(tokenizer.encode(f"one {word}", add_special_tokens=False)) > 65_535


def test_jaccard_components_equal_brute_force(docs):
    found = rows(jaccard_join.jaccard_components(docs, block_sets=1))
    sets = {}
    for row in docs.collect():
        words = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    for a, mine in sets.items():
        links = [b for b, other in sets.items() if b != a and mine and 100 * len(mine & other) >= 80 * len(mine | other)]
        assert (found[a].n_shingles, found[a].n_links) == (len(mine), len(links))
        assert found[a].component_id == min([a, *links])


@pytest.mark.parametrize("hot_bytes", [6_000_000, 10])
def test_repeated_bytes_equal_brute_force(docs, hot_bytes):
    found = rows(byte_dedup.summary(byte_dedup.remove_repeated_bytes(docs, hot_bytes=hot_bytes)))
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = Counter(t[i : i + 400] for t in texts.values() for i in range(len(t) - 399))
    for key, text in texts.items():
        gone = set()
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone.update(range(i, i + 400))
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        assert (found[key].n_removed, found[key].kept_sha256) == (len(gone), hashlib.sha256(kept).hexdigest())
        assert found[key].text == kept.decode("utf-8", "ignore")


def test_repeated_bytes_are_cut_without_python_batches_of_whole_texts(docs):
    plan = byte_dedup.remove_repeated_bytes(docs)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInPandas" in plan and "MapInPandas" not in plan


def test_cut_bytes_are_read_like_python_reads_them(spark):
    # Corrupted bytes, made up for this test: parts of characters next to each other and to whole ones.
    parts = [b"a", "é".encode(), "€".encode(), "😀".encode(), b"\xc0", b"\xe0\x80", b"\xed\xa0\x80", b"\xe2\x82", b"\xf0\x9f\x98", b"\x82\xac", b"\xf4\x90", b"\n$1"]
    drawn = np.random.default_rng(5).integers(0, len(parts), (500, 6))
    data = [b"", *(b"".join(parts[i] for i in row) for row in drawn)]
    found = spark.createDataFrame([(bytearray(d),) for d in data], "data binary").select("data", byte_dedup._whole_characters(F.col("data")).alias("text"))
    assert all(r.text == bytes(r.data).decode("utf-8", "ignore") for r in found.collect())


def test_merged_shards_find_overlapping_repeats():
    found = bwt_merge.repeated_starts([b"abababab", b"xxabab", b""], 4, steps=4, shard_bytes=4)
    assert [f.tolist() for f in found] == [[0, 1, 2, 3, 4], [2], []]


def test_integers_of_more_than_16_bits_are_sorted_stably():
    keys = np.array([70_000, 4_464, 0, 70_000, 2**32 - 1, 65_536, 0])
    assert bwt_merge.sorted_order(keys).tolist() == [2, 6, 1, 5, 0, 3, 4]


def test_base_counts_equal_plain_code(docs):
    found = rows(robust_outliers.judge_texts(docs))
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (found[row.doc_id].n_words, found[row.doc_id].n_repeat_words) == (len(words), len(repeated))
        assert found[row.doc_id].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_conversation_round_trip(spark):
    # Turns made up for the test, with the template's own marks inside the texts.
    said = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\s> [\\/INST] </s>"), ("a]b", "[/ROLE]"), ("assistant", "")]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)] + [(2, 0, None, None)], "conv_id long, turn long, role string, text string")
    formatted = rows(chat_render.format_conversations(turns), "conv_id")
    assert chat_render.read_turns(formatted[1].formatted) == said
    read = rows(chat_render.read_back(chat_render.format_conversations(turns)), "conv_id")
    assert read[1].loss_sha256 == hashlib.sha256(said[1][1].encode()).hexdigest()
    assert read[2].n_turns == 1 and not read[1].rewrites_history


def test_template_that_rewrites_history_is_reported():
    last_only = lambda messages: "".join(m["content"] if m is messages[-1] else "-" for m in messages)
    assert chat_render.render([{"role": "user", "content": c} for c in ("one", "two")], last_only).rewrites_history


def test_repeated_passage_goes_from_the_later_document(spark):
    passage = " ".join(f"shared{i}" for i in range(55)) + "."
    texts = ["First start. " + passage, "Another opening sentence here. " + passage, "Nothing in common at all.", None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, removed string")
    found = rows(passage_dedup.remove_repeated_passages(docs))
    assert [found[i].text for i in range(5)] == [texts[0], "Another opening sentence here. ", *texts[2:]]
    assert texts[1][found[1].removed[0].start : found[1].removed[0].end] == passage


def test_unique_sentence_between_repeated_ones_stays(spark):
    before, after = (" ".join(f"{name}{i}" for i in range(20)) + "." for name in ("before", "after"))
    texts = [f"{before} {after}", f"{before} This sentence stands nowhere else. {after}", f"{before} Only here. {after}"]
    found = rows(passage_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].text for i in range(3)] == [texts[0], texts[1], " Only here. "]


def test_repeated_passage_of_short_lines_goes_whatever_stands_around_it(spark):
    lines = "\n".join(f"left{i} middle{i} right{i}" for i in range(15))
    texts = [lines, f"Own words.\n{lines}\nOwn end.", f"One.\nTwo.\n{lines}"]
    found = rows(passage_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].text for i in range(3)] == [lines, "Own words.\n\nOwn end.", "One.\nTwo.\n"]


def test_first_copy_stays_whole_where_a_line_repeats(spark):
    docs = spark.createDataFrame([(1, "ha ha\n" * 40), (2, "ha ha\n" * 40)], "doc_id long, text string")
    found = rows(passage_dedup.remove_repeated_passages(docs))
    assert (found[1].text.split(), found[2].text.split()) == (["ha"] * 4, [])


def test_benchmark_item_is_found_reworded(spark):
    item = " ".join(f"term{i}" for i in range(40))
    reworded = item.replace("term7", "other").replace("term20 ", "")
    filler = [" ".join(f"f{i}x{j}" for j in range(80)) for i in range(20)]
    docs = spark.createDataFrame([*enumerate(filler), (98, filler[0] + " " + reworded), (99, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, bench).collect()] == [(98, 1)]
    assert decontamination.benchmark_matches(docs, bench.where("item_id > 1")).count() == 0


def test_benchmark_items_of_common_or_few_words_are_found_verbatim(spark):
    common = "it is what it was and so it will be for all of us"
    texts = [" ".join(sorted(common.split())) + f" own{i}" for i in range(30)] + [f"He said: {common}!", "Who is it, then?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, common), (2, "Who is it"), (3, "...")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, bench).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(30, 1, 1.0, None), (31, 2, 1.0, None)]


def test_mixing_meets_targets_and_keeps_columns(spark):
    docs = spark.createDataFrame(
        [(i, "w " * 10, "big" if i % 10 else "small", None if i % 2 else "en") for i in range(4_000)], "doc_id long, text string, source string, lang string"
    )
    mixed = mixing.mix_documents(docs, {"source": F.col("source"), "lang": F.col("lang")}, exponent=0.5)
    shares = {r.source: r["count"] / mixed.count() for r in mixed.groupBy("source").count().collect()}
    assert abs(shares["small"] - 0.25) < 0.05 and mixed.columns == [*docs.columns, "sampling_probability"]
    assert mixing.mix_documents(docs.limit(0), {"source": F.col("source")}).count() == 0


def test_tiny_source_does_not_shrink_the_sample(spark):
    docs = spark.range(8_001).select(
        F.col("id").alias("doc_id"), F.lit("w " * 10).alias("text"),
        F.when(F.col("id") == 8_000, "tiny").when(F.col("id") % 4 == 0, "small").otherwise("big").alias("source"),
    )
    goals = spark.createDataFrame([("tiny", 0.2), ("small", 0.4), ("big", 0.4)], "source string, share double")
    mixed = mixing.mix_documents(docs, {"source": F.col("source")}, targets={"source": goals}, token_share=0.3)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["tiny"] == 1 and abs(counts["small"] - 1_200) < 120 and abs(counts["big"] - 1_200) < 120


def test_toxicity_folding_and_exceptions(spark):
    texts = spark.createDataFrame([("a harmless line", 0)], "text string, label int")
    model = toxicity.train(texts)
    said = ["you іd1ot and c1own", "put it in the trash can please", None, ""]
    docs = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    assert [r.predicted for r in toxicity.toxicity_scores(docs, model).orderBy("doc_id").collect()] == [1, 0, 0, 0]


def test_quality_model_learns_from_statistics(spark):
    good = [" ".join(f"plain{i}{j}" for j in range(40)) + "." for i in range(60)]
    bad = ["$$$ ### " * 20 + str(i) for i in range(60)]
    model = quality_gam.train(spark.createDataFrame([(t, 1) for t in good] + [(t, 0) for t in bad], "text string, label int"))
    docs = spark.createDataFrame([(0, good[0] + " more"), (1, bad[0] + "%"), (2, None)], "doc_id long, text string")
    found = rows(quality_gam.quality_scores(docs, model))
    assert found[0].score > 0.8 > 0.2 > found[1].score and 0 <= found[2].score <= 1


def test_lexicon_ignores_what_long_texts_hold_by_chance(spark):
    toxic = [(f"bad{'abcdefgh'[i]} chance today", 1) for i in range(8)]
    clean = [("chance " + " ".join(f"calm{j}" for j in range(200)), 0)] * 8 + [("a quiet day", 0)] * 40
    weights = toxicity.learn_lexicon(spark.createDataFrame(toxic + clean, "text string, label int"), min_evidence=5.0)
    assert " bad" in weights and not any(w.startswith(" cal") for w in weights)


OPERATORS = {
    "tokens": lambda d: token_counts.token_counts(d, tokenizer_json()),
    "similar": lambda d: jaccard_join.jaccard_components(d),
    "bytes": lambda d: byte_dedup.summary(byte_dedup.remove_repeated_bytes(d)),
    "passages": lambda d: passage_dedup.remove_repeated_passages(d),
    "outliers": lambda d: robust_outliers.judge_texts(d),
    "toxicity": lambda d: toxicity.toxicity_scores(d, toxicity.ToxicityModel({" bad": 1.0}, (), 8.0, -2.0)),
}


def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result_and_empty_tables_have_none(docs, name):
    assert OPERATORS[name](docs).count() == docs.count()
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_empty_tables_have_no_leaks_and_no_sample(docs):
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert decontamination.benchmark_matches(docs.limit(0), items).count() == 0
    assert decontamination.benchmark_matches(docs, items.limit(0)).count() == 0
    assert mixing.mix_documents(docs.limit(0), {"source": F.col("source")}).count() == 0
