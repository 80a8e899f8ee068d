"""Exact substring deduplication: repeated passages stay only in the document with the least id.

A window is ``WINDOW`` consecutive words. A word goes if a window that covers it
also starts in a document with a smaller id. The work is done in shards that
need no more than a bounded stretch of text around each candidate:

1. Each window is assigned to the least hash among its short word runs. Equal
   windows have equal hashes, wherever they stand. Consecutive windows with one
   hash form a segment.
2. Equal segments are combined, so a passage copied a million times counts once,
   with the least id that has it. Segments whose hash occurs in one document
   alone can't repeat and are left out.
3. The words of the remaining distinct segments are dealt out by hash. Each shard
   builds a compressed FM-index over them, streams the segments through it, and
   reports for every window the least id of a document that has it.
4. The reports go back to all documents with that segment, as word intervals.

A hash inside a widespread line can gather more text than one index holds. Its
segments are then divided into single windows, dealt out by the hash of all their
words, and go through steps 2 to 4 again: equal windows still meet, wherever they stand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.common import Memo, utf8
from quantlake.llm.fm_index import FmIndex
from quantlake.session import materialize

WINDOW = 50
#: Words in the runs whose least hash a window is assigned to; a power of two.
RUN = 8
#: Words that one index holds. Segments of a hash with more text than that are divided.
INDEXED_WORDS = 1_000_000

#: What tells documents apart, what a segment consists of, and on what equal segments agree.
DOCUMENT = ("doc_id", "text_key")
SEGMENT = (*DOCUMENT, "start", "windows", "key", "content")
SAME = ("key", "content", "windows")

_NO_OWNER = np.iinfo(np.int64).max
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)


class _Powers:
    """Powers of an odd number and of its inverse, modulo 2 to the 64th."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    @staticmethod
    def _first(count: int, base: int) -> np.ndarray:
        powers = np.full(count, base, np.uint64)
        powers[0] = 1
        return np.cumprod(powers, dtype=np.uint64)

    def of(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if count > len(self.up):
            size = max(count, 2 * len(self.up))
            self.up, self.down = (self._first(size, base) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        return self.up[:count], self.down[:count]


def _contents(words: np.ndarray, starts: np.ndarray, lengths, powers: _Powers) -> np.ndarray:
    """Hashes of the stretches of ``lengths`` words from ``starts`` on."""
    up, down = powers.of(len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up, dtype=np.uint64)])
    return ((sums[starts + lengths] - sums[starts]) * down[starts]).view(np.int64)


def _segments(words: np.ndarray, window: int, powers: _Powers) -> tuple[np.ndarray, ...]:
    """Start, number of windows, assigned hash and content hash of each segment of one document."""
    runs, size = words, 1
    while size < RUN:
        runs = runs[:-size] * _MIX + runs[size:]
        runs = (runs ^ runs >> _SHIFT) * np.uint64(_BASE)
        size *= 2
    least, width, need = runs, 1, window - RUN + 1
    while width * 2 <= need:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if need > width:
        least = np.minimum(least[:width - need], least[need - width:])
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    windows = np.diff(np.append(starts, len(least)))
    return starts, windows, least[starts].view(np.int64), _contents(words, starts, windows + window - 1, powers)


def _map_words(docs: DataFrame, find: Callable[[np.ndarray, dict, _Powers], tuple[np.ndarray, ...]]) -> DataFrame:
    """The segments that ``find`` returns for the hashed words of each document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, powers = Memo(xxhash.xxh64_intdigest), _Powers()
        for rows in batches:
            parts = []
            for row in rows.to_dict("records"):
                words = utf8(row["text"]).split()
                found = find(np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)), row, powers)
                parts.append([np.full(len(found[0]), row[c], np.int64) for c in DOCUMENT] + list(found))
            yield pd.DataFrame(dict(zip(SEGMENT, [np.concatenate(c) for c in zip(*parts)])) if parts else {c: [] for c in SEGMENT})

    return docs.mapInPandas(run, "doc_id long, text_key long, start int, windows int, key long, content long")


def document_segments(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The segments of every document; ``docs`` has ``doc_id, text_key, text``."""
    none = (np.empty(0, np.int64),) * 4
    return _map_words(docs.select(*DOCUMENT, "text"), lambda words, row, powers: (
        _segments(words, window, powers) if len(words) >= window else none))


def _single_windows(docs: DataFrame, segments: DataFrame, window: int) -> DataFrame:
    """Every window of these segments as a segment of its own, assigned to the hash of all its words."""
    wanted = segments.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("start", "windows")).alias("wanted"))

    def find(words: np.ndarray, row: dict, powers: _Powers) -> tuple[np.ndarray, ...]:
        starts = np.concatenate([np.arange(s["start"], s["start"] + s["windows"]) for s in row["wanted"]])
        content = _contents(words, starts, window, powers)
        return starts, np.ones(len(starts), np.int64), content, content

    return _map_words(docs.join(wanted, list(DOCUMENT)), find)


def _index_and_search(texts: list[bytes], owners: np.ndarray, window: int) -> np.ndarray:
    """Least owner of every window of every text, one after the other, over all texts."""
    codes: dict[bytes, int] = {}
    split = [t.split() for t in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    starts = np.cumsum(lengths + 1) - lengths - 1
    words = np.zeros(int(lengths.sum()) + len(split), np.int64)
    for start, line in zip(starts.tolist(), split):
        words[start:start + len(line)] = [codes.setdefault(w, len(codes) + 1) for w in line]
    owner = np.repeat(owners, lengths + 1)
    least = np.full(len(words), _NO_OWNER, np.int64)
    edges = [0, *np.flatnonzero(np.diff(starts // INDEXED_WORDS)) + 1, len(split)]
    for a, b in zip(edges, edges[1:]):
        begin, end = starts[a], starts[b] if b < len(split) else len(words)
        # Numbers from 1 without gaps for the words of this index; 0 for all others.
        known = np.unique(words[begin:end])
        to_own = np.zeros(len(codes) + 1, np.int64)
        to_own[known] = np.arange(len(known))
        index = FmIndex(to_own[words[begin:end]], owner[begin:end], window)
        least = np.minimum(least, index.least_owners(to_own[words], starts, lengths, _NO_OWNER))
    inside = np.arange(len(words)) - np.repeat(starts, lengths + 1) <= np.repeat(lengths - window, lengths + 1)
    return least[inside]


def _search_shard(window: int):
    """Function over a shard's rows, sorted by key: the window intervals that a smaller id has too."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        least = _index_and_search(rows["words"].tolist(), rows["first_doc"].to_numpy(), window)
        row = np.repeat(np.arange(len(rows)), rows["windows"])
        offset = np.arange(len(row)) - np.repeat(np.cumsum(rows["windows"]) - rows["windows"], rows["windows"]).to_numpy()
        new = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(least) != 0)]))
        runs = np.diff(np.append(new, len(row)))
        out = rows.iloc[row[new]][["key", "content", "windows", "last_doc"]].reset_index(drop=True)
        out["from_window"], out["run"], out["owner"] = offset[new], runs, least[new]
        return out[out["owner"] < out["last_doc"]].drop(columns="last_doc")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for rows in batches:
            held.append(rows)
            size += int((rows["windows"] + window).sum())
            if size >= INDEXED_WORDS:
                rows = pd.concat(held, ignore_index=True)
                whole = rows["key"] != rows["key"].iloc[-1]
                if whole.any():
                    yield search(rows[whole].reset_index(drop=True))
                held = [rows[~whole]]
                size = int((held[0]["windows"] + window).sum())
        if held and sum(map(len, held)):
            yield search(pd.concat(held, ignore_index=True))

    return run


def _shared(segments: DataFrame) -> DataFrame:
    """The distinct segments whose key occurs in several documents, with the first place and the largest id of each."""
    distinct = segments.groupBy(*SAME).agg(
        F.min(F.struct(*DOCUMENT, "start")).alias("at"), F.max("doc_id").alias("last_doc"))
    keys = segments.groupBy("key").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
    return distinct.join(keys.where(F.col("lo") < F.col("hi")).select("key"), "key")


def _search(docs: DataFrame, segments: DataFrame, shared: DataFrame, window: int) -> DataFrame:
    """Word intervals of ``segments`` that a smaller id has too, found by indexing the ``shared`` ones."""
    wanted = shared.groupBy(*[F.col(f"at.{c}").alias(c) for c in DOCUMENT]).agg(
        F.collect_set(F.struct(*SAME, "last_doc", F.col("at.start").alias("start"))).alias("wanted"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for doc_id, text, wanted in zip(rows["doc_id"], rows["text"], rows["wanted"]):
                words = utf8(text).split()
                found += [(s["key"], s["content"], s["windows"], doc_id, s["last_doc"],
                           b" ".join(words[s["start"]:s["start"] + s["windows"] + window - 1])) for s in wanted]
            yield pd.DataFrame(found, columns=["key", "content", "windows", "first_doc", "last_doc", "words"])

    texts = docs.join(wanted, list(DOCUMENT)).select("doc_id", "text", "wanted").mapInPandas(
        cut, "key long, content long, windows int, first_doc long, last_doc long, words binary")
    shards = texts.repartition("key").sortWithinPartitions("key")
    reports = materialize(shards.mapInPandas(
        _search_shard(window), "key long, content long, windows int, from_window int, run int, owner long"), "reports")
    first = F.col("start") + F.col("from_window")
    return segments.join(reports, list(SAME)).where(F.col("owner") < F.col("doc_id")).select(
        *DOCUMENT, first.alias("first"), (first + F.col("run") + window - 2).alias("last"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")


def repeated_intervals(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text_key, first, last``: word intervals covered by windows that a smaller id has too."""
    docs = _keyed(docs).where(F.col("doc_id").isNotNull())
    segments = materialize(document_segments(docs, window), "segments")
    shared = materialize(_shared(segments), "shared")
    large = materialize(
        shared.groupBy("key").agg(F.sum(F.col("windows") + window).alias("words"))
        .where(F.col("words") > INDEXED_WORDS).select("key"), "large-keys")
    found = _search(docs, segments, shared.join(large, "key", "left_anti"), window)
    if large.isEmpty():
        return found
    single = materialize(_single_windows(docs, segments.join(large, "key", "left_semi"), window), "single-windows")
    return found.unionByName(_search(docs, single, _shared(single), window))


def remove_repeats(docs: DataFrame, window: int = WINDOW, keep_text: bool = True) -> DataFrame:
    """``doc_id, text, n_words, n_removed, kept_sha256`` per document, repeated passages removed.

    Words are the stretches between ASCII white space; ``text`` joins the kept ones
    by single spaces (absent with ``keep_text=False``) and ``kept_sha256`` is its
    digest. Repeats are judged on the documents as they are, not on what is left
    of them. A null text has no words. Rows with one id count as parts of one document
    and take nothing from each other. Documents without an id have no place in the
    order: they keep all their words and take none from others.
    """
    intervals = repeated_intervals(docs, window).groupBy(*DOCUMENT).agg(
        F.collect_set(F.struct("first", "last")).alias("repeats"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for text, repeats in zip(rows["text"], rows["repeats"]):
                words = utf8(text).split()
                kept = words
                if repeats is not None:
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, [r["first"] for r in repeats], 1)
                    np.add.at(edge, [r["last"] + 1 for r in repeats], -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
                line = b" ".join(kept)
                found.append((line.decode("utf-8", "surrogatepass") if keep_text else "", len(words),
                              len(words) - len(kept), hashlib.sha256(line).hexdigest()))
            out = pd.DataFrame(found, columns=["text", "n_words", "n_removed", "kept_sha256"])
            out.insert(0, "doc_id", rows["doc_id"].astype("Int64"))
            yield out

    cleaned = _keyed(docs).join(intervals, list(DOCUMENT), "left").select("doc_id", "text", "repeats").mapInPandas(
        run, "doc_id long, text string, n_words long, n_removed long, kept_sha256 string")
    return cleaned if keep_text else cleaned.drop("text")
