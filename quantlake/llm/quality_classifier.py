"""Quality classifier: hashed word n-gram logistic regression.

Features are hashed into a fixed number of slots:

* each word, and each word's shape (letters folded, punctuation kept);
* adjacent pairs of words, combined by exclusive-or, so that a word followed
  by itself always falls into the same slot and stutter is learned as one fact;
* adjacent pairs of shapes.

A feature's value is the square root of its share of the document's words. A
score is the logistic function of the sparse dot product with the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.common import Memo, labelled_sample, utf8
from quantlake.llm.linear import Ftrl, sigmoid, train

SLOT_BITS = 18
#: Most labelled documents the classifier is fitted on.
TRAINING_ROWS = 8_000
#: Documents scoring at least this much count as good.
KEEP_FROM = 0.3

_MIX = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = re.compile(r"[^\W\d_]+")


def _shape(word: str) -> str:
    return _LETTERS.sub(lambda m: "X" if len(m[0]) > 1 and m[0].isupper() else "x", word)


def _hashes(word: str) -> int:
    """The hash of the word in the upper 32 bits, that of its shape in the lower."""
    return xxhash.xxh32_intdigest(utf8(word)) << 32 | xxhash.xxh32_intdigest(utf8(_shape(word)), 7)


def quality_features():
    """A function from a text to its distinct feature slots and their values."""
    memo = Memo(_hashes)
    slots, down = np.uint64((1 << SLOT_BITS) - 1), np.uint64(64 - SLOT_BITS)

    def features(text: str) -> tuple[np.ndarray, np.ndarray]:
        words = text.split()
        if not words:
            return np.zeros(1, np.int64), np.ones(1)
        both = np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))
        word, shape = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
        ids = np.concatenate([
            word & slots,
            shape & slots,
            ((word[:-1] ^ word[1:]) * _MIX) >> down,
            ((shape[:-1] * np.uint64(31) + shape[1:]) * _MIX) >> down,
        ]).astype(np.int64)
        # Slot 0 is the constant term; what hashes to it moves to slot 1.
        ids, counts = np.unique(np.maximum(ids, 1), return_counts=True)
        return np.append(0, ids), np.append(1.0, np.sqrt(counts / len(words)))

    return features


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from at most ``rows`` documents labelled 1 (good) or 0."""
    sample = labelled_sample(docs, labels, "quality", rows)
    return train(sample, quality_features, 1 << SLOT_BITS, Ftrl(alpha=0.5, l1=0.1, epochs=3))


def quality_score(text, weights: np.ndarray):
    """Column of scores from 0 to 1 for a text column.

    Null and empty texts get the score of the constant term. The weights have a
    fixed size, so what is sent to the executors does not grow with the data.
    """
    model = weights.astype(np.float32)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = quality_features()
        for texts in batches:
            rows = (features(t or "") for t in texts)
            yield pd.Series([float(sigmoid(model[i] @ v)) for i, v in rows], dtype=float)

    return score(text)
