"""Token counts of a byte-level BPE tokenizer, by table lookup of whole pre-tokens.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each on its own, so the
length of a text is the sum of the lengths of its pre-tokens. Most pre-tokens are frequent words.
Their lengths are computed once and broadcast as a compact table; the rest are encoded by the
worker that meets them and kept in its cache. No pre-token is ever shuffled.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the byte-level pre-tokenizer.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class PreTokenLengths:
    """Number of tokens of texts, from the frequent table, a cache and the tokenizer itself."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int] | None = None, cache_size: int = 500_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        spec = json.loads(tokenizer_json)
        if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("pre-token lengths need a byte-level tokenizer without a normalizer")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.pattern = regex.compile(PRE_TOKEN)
        self.frequent = frequent or {}
        self.cache_size = cache_size
        self.cache: dict[str, int] = {}

    def encode(self, pieces: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text. A text that holds the string of an added token goes to the tokenizer whole."""
        whole = [i for i, t in enumerate(texts) if any(s in t for s in self.special)]
        pieces = [self.pattern.findall(t) for t in texts]
        for i in whole:
            pieces[i] = []
        frequent, cache = self.frequent, self.cache
        unknown = list({p for ps in pieces for p in ps if p not in frequent and p not in cache})
        if len(cache) + len(unknown) > self.cache_size:
            cache.clear()
            unknown = list({p for ps in pieces for p in ps if p not in frequent})
        cache.update(zip(unknown, self.encode(unknown)))
        get = frequent.get
        totals = [sum(get(p) or cache[p] for p in ps) for ps in pieces]
        for i, n in zip(whole, self.encode([texts[i] for i in whole])):
            totals[i] = n
        return totals


@lru_cache(maxsize=2)
def _worker_lengths(tokenizer_json: str, words: str, sizes: bytes) -> PreTokenLengths:
    """The lookup of this worker process, which keeps its cache from one task to the next."""
    frequent = dict(zip(words.split("\n"), np.frombuffer(sizes, np.uint32).tolist())) if sizes else {}
    return PreTokenLengths(tokenizer_json, frequent)


def frequent_words(documents: DataFrame, text_column: str = "text", *, table_size: int = 65_536, per_task: int = 8_192) -> list[str]:
    """The words that most texts repeat, by their counts over all documents.

    Each task counts the words of its own texts and passes on its ``per_task`` commonest, so what
    is shuffled is bounded by the number of tasks. The list only decides what is looked up in the
    broadcast table instead of a worker's cache; counts of tokens never depend on it.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(text.split())
            if len(total) > 20 * per_task:
                total = Counter(dict(total.most_common(10 * per_task)))
        top = [(w, n) for w, n in total.most_common(per_task) if w.isalpha()]
        yield pd.DataFrame(top, columns=["word", "n"])

    found = (
        documents.select(F.col(text_column).alias("text")).where(F.col("text").isNotNull())
        .mapInPandas(count, "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word").limit(table_size)
    )
    return [row.word for row in found.collect()]


def token_counts(
    documents: DataFrame,
    tokenizer_json: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    limit: int = 512,
    table_size: int = 65_536,
) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every text, one row per input row.

    ``tokenizer_json`` is the content of a tokenizer file. A NULL text counts as an empty one: no
    bytes, no tokens. Repeated rows each give a row; NULL identifiers are passed on.
    """
    spark = documents.sparkSession
    words = [" " + w for w in frequent_words(documents, text_column, table_size=table_size)]
    lengths = np.array(PreTokenLengths(tokenizer_json).encode(words), dtype=np.uint32)
    table = spark.sparkContext.broadcast(("\n".join(words), lengths.tobytes()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = _worker_lengths(tokenizer_json, *table.value)
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                part = batch.iloc[start : start + 1_000]
                n = lookup.counts(part["text"].tolist())
                yield pd.DataFrame({"id": part["id"], "n_bytes": part["n_bytes"], "n_tokens": n})

    id_type = documents.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.col(text_column), F.lit(""))
    counted = documents.select(
        F.col(id_column).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes")
    ).mapInPandas(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
