"""Byte-level BPE encoding and decoding in time linear in the text.

Each match of the split pattern is encoded by itself. Its bytes are mapped to
Latin-1 characters, so that one Aho-Corasick pass lists the vocabulary tokens
that start at each position. The encoder takes the longest token and goes on as
long as neighbouring tokens are compatible, that is, as long as merging their
joined bytes by rank gives exactly these two tokens. Where they are not, it
falls back to the next shorter token. A sequence whose neighbours are all
compatible is the one that the merges produce. Compatibility is memoised, and a
position that leads nowhere is never entered twice.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.common import Memo, utf8

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """One encoder per file and process, so that the tasks of a worker share its memos."""
    return ByteBpe(read_ranks(path))


class ByteBpe:
    """Encoder and decoder for one rank table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.matcher = ahocorasick.Automaton()
        for token in ranks:
            self.matcher.add_word(token.decode("latin-1"), len(token))
        self.matcher.make_automaton()
        self.first_edge = Memo(lambda token: self._edge(token, 0))
        self.last_edge = Memo(lambda token: self._edge(token, 1))
        self.shorter = Memo(self._shorter)
        self.compatible = Memo(self._compatible)
        self.pieces = Memo(lambda piece: self.encode_piece(utf8(piece)))

    def merge(self, data: bytes, below: int | None = None) -> list[bytes]:
        """Join the adjacent pair of least rank, leftmost first, while that rank is under ``below``."""
        limit = len(self.ranks) + 1 if below is None else below
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, limit), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= limit:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge gives ``token``; None for a single byte."""
        if len(token) == 1:
            return None
        parts = self.merge(token, below=self.ranks[token])
        if len(parts) != 2:
            raise ValueError(f"no merge produces the token {token!r}")
        return parts[0], parts[1]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """Tokens that stand at one end of ``token`` while it is built, each with the rank that absorbs it."""
        found, absorbed_at = [], len(self.ranks) + 1
        while True:
            found.append((token, absorbed_at))
            parts = self.halves(token)
            if parts is None:
                return found
            token, absorbed_at = parts[side], self.ranks[token]

    def _compatible(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether no merge across the border comes before those that build the two tokens.

        Of equal ranks the leftmost pair merges first, hence the two comparisons.
        """
        rank_of, right = self.ranks.get, self.first_edge[pair[1]]
        for x, x_until in self.last_edge[pair[0]]:
            for y, y_until in right:
                rank = rank_of(x + y)
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def _shorter(self, token: bytes) -> int:
        """Length of the longest token that ``token`` starts with, itself excluded; 0 without one."""
        return next((n for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), 0)

    def encode_piece(self, data: bytes) -> bytes:
        """Packed ids of one match of the split pattern."""
        if data in self.ranks:
            return self.packed[data]
        longest = [0] * len(data)
        for last, length in self.matcher.iter(data.decode("latin-1")):
            longest[last + 1 - length] = length  # lengths rise for a given start
        compatible, tokens, dead = self.compatible, [], set()
        at, length = 0, longest[0] if data else 0
        while at < len(data):
            token = data[at:at + length]
            if length and at + length not in dead and (not tokens or compatible[tokens[-1], token]):
                tokens.append(token)
                at += length
                length = longest[at] if at < len(data) else 0
            elif length:
                length = self.shorter[token]
            elif tokens:
                # Nothing that starts here fits what comes before it.
                dead.add(at)
                token = tokens.pop()
                at -= len(token)
                length = self.shorter[token]
            else:
                raise ValueError("the rank table lacks single bytes of the text")
        return b"".join([self.packed[t] for t in tokens])

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; null and empty texts have none."""
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.split.findall(text or ""))), "<u4")

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, rank_file: str | None = None, keep_ids: bool = True) -> DataFrame:
    """``doc_id, n_tokens, token_ids, ids_sha256, decoded_sha256`` per document.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers
    (absent with ``keep_ids=False``), ``ids_sha256`` their digest, and
    ``decoded_sha256`` the digest of the bytes that decoding them gives. A null
    text is encoded as an empty one. The rank file must exist on every executor;
    by default it is looked up there in the folder TOKENIZER_DIR.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(rank_file or default_rank_file())
        for rows in batches:
            found = []
            for text in rows["text"]:
                ids = bpe.encode(text)
                packed = ids.tobytes()
                found.append((len(ids), packed if keep_ids else b"", hashlib.sha256(packed).hexdigest(),
                              hashlib.sha256(bpe.decode(ids.tolist())).hexdigest()))
            out = pd.DataFrame(found, columns=["n_tokens", "token_ids", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", rows["doc_id"].to_numpy())
            yield out

    schema = "doc_id long, n_tokens long, token_ids binary, ids_sha256 string, decoded_sha256 string"
    encoded = docs.select(F.col("doc_id"), F.col("text")).mapInPandas(run, schema)
    return encoded if keep_ids else encoded.drop("token_ids")
