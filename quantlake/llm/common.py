"""Small helpers that the corpus operators share."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries a worker keeps in one memo table before it starts afresh. This only
#: bounds memory: a dropped entry is computed again when it is next needed.
MEMO_ENTRIES = 200_000

#: Words are the stretches between ASCII white space, as bytes.split() cuts them.
WORD = re.compile(r"[^\x20\x09-\x0D]+")


class Memo(dict):
    """A dictionary that computes what it lacks and never outgrows its bound."""

    def __init__(self, compute, entries: int = MEMO_ENTRIES, longest: int = 256):
        super().__init__()
        self.compute, self.entries, self.longest = compute, entries, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.entries:
                self.clear()
            self[key] = value
        return value


def utf8(text: str | None) -> bytes:
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def in_holdout(doc_id, folds: int = 5):
    """True for the ids kept out of training: crc32 of the id's digits, modulo ``folds``, is 0."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def word_count(text):
    """Number of words of a text column; null counts as empty. Built-in functions only."""
    gaps = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.length(F.regexp_replace(gaps, r"[\x20\x09-\x0D]+", "")).cast("long")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled training documents.

    The ids are drawn by a hash, so reruns draw the same ones, and only from
    rows outside the hold-out fold whose label is not null. The drawn ids are at
    most ``rows`` pairs of numbers, which bounds the broadcast.
    """
    drawn = (
        labels.select(F.col("doc_id").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~in_holdout(F.col("doc_id")))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    texts = docs.select("doc_id", "text")
    return texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label")
