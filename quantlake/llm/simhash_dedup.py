"""SimHash near-duplicates by covering locality-sensitive hashing.

A fingerprint sums up a document's word shingles in 64 bits; near copies differ
in few of them. To find every pair within ``radius`` bits, each bit position gets
a code of ``radius + 1`` bits that is not zero. Each non-zero code ``v`` defines a
table, which keeps the positions whose code has an odd overlap with ``v``. The
codes of up to ``radius`` differing positions never span the whole code space, so
some ``v`` is orthogonal to all of them: in that table the pair agrees. No pair is
missed, whatever the bits are.

Only distinct fingerprints are compared. A bucket with many of them is divided by
covering its remaining positions in the same way, which again misses no pair and
leaves so few free bits that a bucket's size has a fixed bound. Buckets report a
spanning forest of their links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.common import utf8
from quantlake.llm.components import connected_components
from quantlake.session import materialize

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
#: Distinct fingerprints from which a bucket is divided further.
DIVIDE_FROM = 256

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BIT = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
#: Shingles whose bits are counted at a time.
_BLOCK = 1 << 14


def covering_masks(positions: list[int], radius: int = RADIUS) -> list[int]:
    """Masks over these bit positions such that up to ``radius`` of them avoid some mask entirely."""
    codes = (1 << (radius + 1)) - 1
    code = {p: 1 + i % codes for i, p in enumerate(positions)}
    return [sum(1 << p for p in positions if (code[p] & v).bit_count() % 2) for v in range(1, codes + 1)]


def simhash(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: a bit is set if it is in over half of the shingles' hashes.

    Letters A to Z are lower-cased, words are split at ASCII white space and
    repeated shingles count as often as they occur. A text of fewer words is one
    shingle; a null text or one without words has fingerprint 0.
    """
    words = utf8(text).translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    stops = (ends - 1)[min(words_per_shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, stops)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        block = np.unpackbits(hashes[i:i + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += block.sum(axis=0, dtype=np.uint16)
    return int(_BIT[counts * 2 > len(hashes)].sum())


def simhash_column(text, words_per_shingle: int = SHINGLE_WORDS):
    """Column of fingerprints as signed 64-bit integers."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.array([simhash(t, words_per_shingle) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return fingerprint(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _mask_array(masks: list[int]):
    return F.array(*[F.lit(_signed(m)).cast("long") for m in masks])


def _in_tables(rows: DataFrame, masks, keep: list[str]) -> DataFrame:
    """Each fingerprint once per mask, with the table's number and the bits under the mask."""
    keys = F.transform(masks, lambda m: F.col("fp").bitwiseAND(m))
    return rows.select(*keep, "fp", F.posexplode(keys).alias("t", "key"))


def _forest(bucket: np.ndarray, fp: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is linked inside each bucket. Rows come sorted by bucket."""
    label = np.arange(len(fp))
    bits = fp.view(np.uint64)
    found = []
    for gap in range(1, len(fp)):
        left = np.flatnonzero(bucket[gap:] == bucket[:-gap])
        if not len(left):
            break
        near = left[np.bitwise_count(bits[left] ^ bits[left + gap]) <= radius]
        for i in near[label[near] != label[near + gap]].tolist():
            a, b = i, i + gap
            while label[a] != a:
                label[a] = a = label[label[a]]
            while label[b] != b:
                label[b] = b = label[label[b]]
            if a != b:
                label[max(a, b)] = min(a, b)
                found.append((i, i + gap))
        if len(near):
            label = label[label]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return fp[pairs[:, 0]], fp[pairs[:, 1]]


def _links(buckets: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links between fingerprints that share a ``bucket``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted; the last bucket of a batch may go on in the next one.
        bucket, fp = np.empty(0, np.int64), np.empty(0, np.int64)
        for rows in chain(batches, [None]):
            last = rows is None
            if not last:
                bucket = np.concatenate([bucket, rows.column(0).to_numpy()])
                fp = np.concatenate([fp, rows.column(1).to_numpy()])
            cut = len(bucket) if last else int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            a, b = _forest(bucket[:cut], fp[:cut], radius)
            bucket, fp = bucket[cut:], fp[cut:]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    dealt = buckets.select("bucket", "fp").repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(run, "a long, b long")


def near_fingerprints(fingerprints: DataFrame, radius: int = RADIUS, divide_from: int = DIVIDE_FROM) -> DataFrame:
    """``a, b``: links that connect all fingerprints ``fp`` within ``radius`` bits of each other.

    The fingerprints must be distinct. Pairs beyond the radius never appear; of
    the pairs within it, as many as their connections need.
    """
    masks = covering_masks(list(range(BITS)), radius)
    tables = _in_tables(fingerprints, _mask_array(masks), [])
    sizes = tables.groupBy("t", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    shared = materialize(tables.join(sizes, ["t", "key"]), "buckets")
    bucket = F.xxhash64("t", "key")
    links = _links(shared.where(F.col("n") < divide_from).select(bucket.alias("bucket"), "fp"), radius)
    large = shared.where(F.col("n") >= divide_from).withColumnsRenamed({"t": "upper", "key": "upper_key"})
    finer = F.array(*[
        _mask_array(covering_masks([p for p in range(BITS) if not mask >> p & 1], radius)) for mask in masks])
    divided = _in_tables(large, F.element_at(finer, F.col("upper") + 1), ["upper", "upper_key"])
    fine_bucket = F.xxhash64("upper", "upper_key", "t", "key")
    return links.unionAll(_links(divided.select(fine_bucket.alias("bucket"), "fp"), radius))


def near_duplicates(docs: DataFrame, radius: int = RADIUS, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per document.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included. ``fingerprint`` has 16 hexadecimal digits.
    """
    prints = materialize(
        docs.select("doc_id", simhash_column(F.col("text"), words_per_shingle).alias("fp")), "fingerprints")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_fingerprints(first.select("fp"), radius))
    rooted = first.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = rooted.join(least, "root").select("fp", "component_id")
    return prints.join(component, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
