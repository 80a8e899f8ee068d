"""Small document tables with the odd rows that every operator must bear. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, size string"


def documents(spark, texts, sources=None):
    """One document per text; two extra columns carry names that operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "en", (sources or {}).get(i), None, 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def odd_texts() -> list:
    long = prose(99, 30_000)
    return [None, "", " \t\n", "one", "Zwei  Wörter hier", "🙂 漢字 é", "a" * 20_000, long, long, "x " * 5_000]
