"""Fill-in-the-middle training texts: a document's middle is moved behind its prefix and suffix.

Cuts are chosen in code points, but texts arrive as UTF-8 bytes. Most bytes are ASCII, where both
counts are the same, so only the exceptions are recorded: where each multibyte character stands and
how many bytes it has beyond one. A binary search in that short list turns a cut into a byte
position, and no text is ever decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MultibyteIndex:
    """Code-point and byte positions of one UTF-8 text, from its multibyte characters alone."""

    def __init__(self, data: bytes):
        octets = np.frombuffer(data, np.uint8)
        self.byte_places = np.flatnonzero(octets >= 0xC0)
        lead = octets[self.byte_places]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess_before = np.concatenate([[0], np.cumsum(excess)])
        self.char_places = self.byte_places - self.excess_before[:-1]
        self.n_chars = len(data) - int(self.excess_before[-1])

    def to_bytes(self, chars: int | np.ndarray) -> int | np.ndarray:
        """Byte positions of code-point positions from 0 to the length."""
        return chars + self.excess_before[np.searchsorted(self.char_places, chars)]

    def to_chars(self, octets: int | np.ndarray) -> int | np.ndarray:
        """Code-point positions of byte positions at which a character begins, or of the end."""
        return octets - self.excess_before[np.searchsorted(self.byte_places, octets)]


@dataclass(frozen=True)
class Sentinels:
    """The strings that mark the parts. None may begin with the end of another, so that they are found again."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        marks = (self.prefix, self.suffix, self.middle)
        if not all(marks) or len(set(marks)) < 3:
            raise ValueError("the sentinels must be three different strings")
        inside = any(a != b and a in b for a in marks for b in marks)
        if inside or any(b.startswith(a[i:]) for a in marks for b in marks for i in range(1, len(a))):
            raise ValueError("no sentinel may hold, or begin with the end of, a sentinel")


def draws(id_column: str, seed: int) -> list[Column]:
    """Four numbers of 32 bits for a row, from the SHA-256 of the seed and its identifier."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    documents: DataFrame,
    *,
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output) of every document, one row per input row.

    Two cuts drawn from the identifier part the text into prefix, middle and suffix. ``form`` is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle; ``suffix_first_percent`` of
    the transformed texts) or ``plain``: the text as it is. ``plain_percent`` of the texts stay
    plain, as do empty texts and those that hold a sentinel themselves. ``n`` and the lengths count
    code points; plain texts have NULL lengths. A NULL text is an empty one. Rows with equal or
    NULL identifiers get equal draws.
    """
    marks = [s.encode() for s in (sentinels.prefix, sentinels.suffix, sentinels.middle)]
    id_type = documents.schema[id_column].dataType.simpleString()

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms, lengths, prefixes, middles, outputs = [], [], [], [], []
            texts, hashes = batch.column("data"), [batch.column(f"h{i}").to_numpy() for i in range(4)]
            for text, h1, h2, h3, h4 in zip(texts, *hashes):
                data = text.as_py()
                index = MultibyteIndex(data)
                lengths.append(index.n_chars)
                if not data or h3 % 100 >= 100 - plain_percent or any(m in data for m in marks):
                    forms.append("plain")
                    prefixes.append(None)
                    middles.append(None)
                    outputs.append(data)
                    continue
                cuts = np.sort([h1 % (index.n_chars + 1), h2 % (index.n_chars + 1)])
                start, end = index.to_bytes(cuts).tolist()
                before, after = marks[0] + data[:start], marks[1] + data[end:]
                suffix_first = h4 % 100 < suffix_first_percent
                forms.append("spm" if suffix_first else "psm")
                prefixes.append(int(cuts[0]))
                middles.append(int(cuts[1] - cuts[0]))
                outputs.append(b"".join([after, before] if suffix_first else [before, after]) + marks[2] + data[start:end])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(lengths, pa.int64()), pa.array(forms, pa.string()),
                    pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()),
                ],
                names=["id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    numbers = [h.alias(f"h{i}") for i, h in enumerate(draws(id_column, seed))]
    schema = f"id {id_type}, n long, form string, prefix_chars long, middle_chars long, output binary"
    formed = documents.select(F.col(id_column).alias("id"), text.alias("data"), *numbers).mapInArrow(transform, schema)
    return formed.withColumn("output", F.col("output").cast("string")).withColumnRenamed("id", id_column)


def restored_text(output: str = "output", form: str = "form", sentinels: Sentinels = Sentinels()) -> Column:
    """The original text of a transformed one: each part runs from its sentinel to the next one."""

    def part(own: str, *others: str) -> Column:
        found = F.split_part(F.col(output), F.lit(own), F.lit(2))
        for other in others:
            found = F.split_part(found, F.lit(other), F.lit(1))
        return found

    prefix, suffix, middle = sentinels.prefix, sentinels.suffix, sentinels.middle
    whole = F.concat(part(prefix, suffix, middle), part(middle), part(suffix, prefix, middle))
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(whole)


def summary(formed: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars) with the digests of each output and of the text restored from it."""
    return formed.select(
        id_column, "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"),
    )
