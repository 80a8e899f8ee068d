"""Secret scan: known shapes of credentials, and random strings found by token efficiency.

Natural words and names cost few vocabulary tokens per character; random
strings cost many. A long run of key characters whose ratio of characters to
tokens is low is reported as ``random``, unless it is a known kind of digest or
identifier (a hex digest of a usual length, a UUID, a plain number) or overlaps
a span that one of the fixed patterns reports already.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import functions as F

from quantlake.llm.byte_bpe import SPLIT_PATTERN, default_rank_file, read_ranks

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: A maximal run that is too short can't hold a longer one, so the lengths stand in the patterns.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGNED_CHARS = 8

#: Runs that the token test looks at: key characters with a digit or a change of case inside.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
#: Digests (MD5, SHA-1, SHA-224 to SHA-512), identifiers, numbers and times that are no secrets.
KNOWN = re.compile(
    r"(?ai)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9_-]+|[0-9-]+T[0-9-]+Z?)"
)
#: Random base-64 text has about 1.5 characters a token, identifiers made of words over 2.5.
CHARS_PER_TOKEN = 2.0

SPAN_SCHEMA = "array<struct<kind:string,start:long,end:long>>"


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def find_secrets(text: str, vocabulary: tiktoken.Encoding, ratio: float = CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start and then kind."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= ASSIGNED_CHARS]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted((a, b) for _, a, b in spans)
    at = 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(known) and known[at][1] <= start:
            at += 1
        if any(a < end and b > start for a, b in known[at:at + 3]):
            continue
        run = m[0]
        if MIXED.search(run) and not KNOWN.fullmatch(run):
            if len(run) < ratio * len(vocabulary.encode_ordinary(run)):
                spans.append(("random", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text, rank_file: str | None = None, ratio: float = CHARS_PER_TOKEN):
    """Column with the secrets of a text column: kind, start and end (exclusive) in code points.

    Null and empty texts have none. ``rank_file`` is a token rank file that every
    executor can open; by default it is looked up in the folder TOKENIZER_DIR.
    """

    @F.pandas_udf(SPAN_SCHEMA)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(rank_file or default_rank_file())
        for texts in batches:
            yield pd.Series([
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "", vocabulary, ratio)]
                for t in texts
            ], dtype=object)

    return scan(text)


def redacted(text, rank_file: str | None = None, ratio: float = CHARS_PER_TOKEN, mark: str = "[secret]"):
    """Column with the same texts, each secret replaced by ``mark``; null stays null.

    Of an assignment the name stays readable: only the value is replaced.
    """

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(rank_file or default_rank_file())
        for texts in batches:
            yield pd.Series([None if t is None else _redact(t, vocabulary, ratio, mark) for t in texts], dtype=object)

    return clean(text)


def _redact(text: str, vocabulary, ratio: float, mark: str) -> str:
    out, done = [], 0
    for kind, start, end in find_secrets(text, vocabulary, ratio):
        if kind == "assign":
            start = ASSIGN.match(text, start).start(1)
        if end <= done:
            continue
        if start >= done:
            out += [text[done:start], mark]
        done = end
    return "".join([*out, text[done:]])


def span_text(spans, kinds: tuple[str, ...] = KINDS):
    """``kind:start:end`` of the spans of these kinds, joined by commas."""
    wanted = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans, kind: str):
    """Number of the spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
