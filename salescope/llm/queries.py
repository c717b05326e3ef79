"""One function per job over the text tables of a folder; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import (
    byte_dedup,
    chat_render,
    decontamination,
    fill_in_middle,
    jaccard_join,
    mixing,
    passage_dedup,
    quality_gam,
    robust_outliers,
    token_counts,
    toxicity,
    vector_join,
)
from salescope.llm.training_rows import fold_of, labelled_texts

#: The most labelled rows that a classifier is fitted on.
MAX_TRAINING_ROWS = 20_000

#: Topics told apart by what texts contain, first match first.
TOPICS = (("licences", "(?i)licen[cs]e"), ("tables", r"\|"), ("contacts", "@"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; learned from labels outside the held-out fifth."""
    documents, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    rows = labelled_texts(documents, labels, "quality", folds=5, held_out_fold=0, max_rows=MAX_TRAINING_ROWS)
    scored = quality_gam.quality_scores(documents, quality_gam.train(rows))
    return scored.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of the folder's labels, learned outside the held-out third."""
    documents, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return toxicity.train(
        labelled_texts(documents, labels, "toxic", folds=3, held_out_fold=1, max_rows=MAX_TRAINING_ROWS)
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = toxicity.toxicity_scores(_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return scored.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return token_counts.token_counts(_table(spark, tables_dir, "documents"), file.read())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return passage_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turns and trained text of every conversation, read back from its formatted string."""
    return chat_render.read_back(chat_render.format_conversations(turns))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without strings of 400 bytes that occur anywhere else."""
    return byte_dedup.summary(byte_dedup.remove_repeated_bytes(_table(spark, tables_dir, "documents")))


def outlier_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules and robust outlier verdict of every document within its language and source."""
    return robust_outliers.judge_texts(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold."""
    return decontamination.benchmark_matches(*(_table(spark, tables_dir, t) for t in ("documents", "benchmark")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents linked by an 85 % similarity of their 4-word shingles."""
    return jaccard_join.jaccard_components(_table(spark, tables_dir, "documents"), width=4, percent=85)


def mix(documents: DataFrame) -> DataFrame:
    """A sample in which small sources, languages and topics weigh more than in the corpus."""
    topic = mixing.topic_of(F.coalesce("text", F.lit("")), TOPICS)
    return mixing.mix_documents(documents, {"source": F.col("source"), "lang": F.col("lang"), "topic": topic})


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampled documents with their sampling probability."""
    return mix(_table(spark, tables_dir, "documents"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document in fill-in-the-middle form and of the text restored from it."""
    return fill_in_middle.summary(fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents")))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and classes of near-duplicate embeddings."""
    return vector_join.near_vectors(_table(spark, tables_dir, "embeddings"))
