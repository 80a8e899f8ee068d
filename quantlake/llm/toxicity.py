"""Toxicity of texts, also where spelling hides it.

Insults are disguised by digits and signs that look like letters (``1d10t``), by
letters set apart (``i d i o t``, ``i-d-i-o-t``) and by repetition
(``idiooooot``, ``iddiott``). Such spellings come from a noisy channel: each disguised stretch
is a lattice of what every character may stand for, and a Viterbi search finds
the reading that is most probable under a character language model of the
corpus. The restored words are then scored by a sparse logistic regression over
their beginnings.

Ordinary words have one reading only, so only the odd ones are decoded. Signs at
the ends of a word may be decoration or letters (``a$$``), and doubled letters may
be right, so such words count in both readings.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from quantlake.llm.common import Memo, labelled_sample
from quantlake.llm.linear import Ftrl, sigmoid, train

#: Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c",
}
SEPARATORS = " .-_*~,/"
#: Costs, in nats, of reading a look-alike as a letter and of passing over a character.
LOOKALIKE_COST, SKIP_COST = 1.0, 0.5

#: The model's symbols: word border, a to z, other letters, digits, other signs.
_BORDER, _OTHER, _DIGIT, _SIGN = 0, 27, 28, 29
SYMBOLS = 30

SLOT_BITS = 18
#: Most labelled documents the scorer is fitted on.
TRAINING_ROWS = 8_000
#: Letters from a word's start that one feature covers, least and most.
BEGINNING = (4, 8)
TOXIC_FROM = 0.5

_LETTER_RUN = re.compile(r"[^\W\d_]+")
_REPEATED = re.compile(r"([^\W\d_])\1\1")
_DOUBLED = re.compile(r"([^\W\d_])\1")
_APART = re.compile(r"(?<!\S)\S(?:\s+\S){2,}(?!\S)")
_CORE = re.compile(r"[\w@$|€£(](?:.*\w)?", re.DOTALL)
_SIGNS = "".join(c for c in LOOKALIKES if not c.isalnum())
_SAME_SIGNS = re.compile(rf"([{re.escape(_SIGNS)}])\1*")
#: Punctuation around a word that no reading takes for a letter.
_PLAIN = "".join(c for c in string.punctuation if c not in _SIGNS and c != "_")

#: Characters whose symbols are looked up together.
_COUNTED_TOGETHER = 1 << 20


def _symbol(char: str) -> int:
    if "a" <= char <= "z":
        return ord(char) - 96
    return _BORDER if char.isspace() else _OTHER if char.isalpha() else _DIGIT if char.isdigit() else _SIGN


def _trigrams(text: str, symbols: np.ndarray) -> np.ndarray:
    """How often each cell of the model occurs in the words of a text.

    ``symbols`` holds the symbol of every code point seen so far and -1 for the others.
    """
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for code in np.unique(codes[symbols[codes] < 0]):
        symbols[code] = _symbol(chr(code))
    now = symbols[codes].astype(np.int32)
    before = np.concatenate(([_BORDER], now[:-1]))
    # At the start of a word, both symbols before it are borders.
    earlier = np.where(before == _BORDER, _BORDER, np.concatenate(([_BORDER, _BORDER], now[:-2])))
    in_word = (now != _BORDER) | (before != _BORDER)
    return np.bincount(((earlier * SYMBOLS + before) * SYMBOLS + now)[in_word], minlength=SYMBOLS ** 3)


def character_model(docs: DataFrame) -> np.ndarray:
    """Cost in nats of each symbol after two others, counted over every word of every text.

    The table has ``SYMBOLS`` cubed cells, however large the corpus is.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols, cells = np.full(0x110000, -1, np.int8), np.zeros(SYMBOLS ** 3, np.int64)
        held, size = [], 0
        for text in (text.lower() for rows in batches for text in rows["text"] if text):
            held.append(text)
            size += len(text)
            if size > _COUNTED_TOGETHER:
                cells += _trigrams(" ".join(held), symbols)
                held, size = [], 0
        cells += _trigrams(" ".join(held), symbols)
        used = np.flatnonzero(cells)
        yield pd.DataFrame({"cell": used, "n": cells[used]})

    counts = np.full(SYMBOLS ** 3, 0.1)
    for row in docs.select("text").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        counts[row["cell"]] += row["n"]
    table = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return -np.log(table / table.sum(axis=2, keepdims=True))


class Restorer:
    """Reads disguised words under a character model, and turns the readings into features."""

    def __init__(self, model: np.ndarray, features: Callable[[str], Iterable[int]]):
        self.cost, self.features = model.tolist(), features
        self.letters = Memo(self._letters)
        self.of_word = Memo(lambda word: frozenset(slot for text in self.restore(word) for slot in features(text)))

    @staticmethod
    def _letters(char: str) -> tuple[tuple[str, int, float], ...]:
        """What a character may stand for, itself first, with symbols and costs."""
        return ((char, _symbol(char), 0.0), *((letter, _symbol(letter), LOOKALIKE_COST) for letter in LOOKALIKES.get(char, "")))

    def decode(self, text: str, doubled: bool = False, signs: bool = True) -> str:
        """The most probable reading of a lower-case stretch of text.

        With ``doubled``, one of two equal letters may be passed over; without
        ``signs``, signs that look like letters are letters.
        """
        # For each pair of last symbols: the cost so far and the reading as a linked list.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(_BORDER, _BORDER): (0.0, None)}
        for i, char in enumerate(text):
            letters = self.letters[char]
            if not signs and char in _SIGNS:
                letters = letters[1:]
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for letter, c, price in letters:
                for (a, b), (cost, reading) in paths.items():
                    total = cost + price + self.cost[a][b][c]
                    if (b, c) not in following or total < following[b, c][0]:
                        following[b, c] = (total, (reading, letter))
            again = i > 0 and text[i - 1] == char
            if char in SEPARATORS or (again and (
                    char in (text[i - 2:i - 1], text[i + 1:i + 2]) or (doubled and char.isalpha()))):
                for state, (cost, reading) in paths.items():
                    if state not in following or cost + SKIP_COST < following[state][0]:
                        following[state] = (cost + SKIP_COST, reading)
            paths = following
        _, reading = min(((cost + self.cost[a][b][_BORDER], r) for (a, b), (cost, r) in paths.items()), key=lambda p: p[0])
        chars = []
        while reading is not None:
            reading, char = reading
            chars.append(char)
        return "".join(reversed(chars))

    def restore(self, word: str) -> tuple[str, ...]:
        """The readings of a word, first the one without signs at its end."""
        if word.isalpha() and not _DOUBLED.search(word):
            return (word,)
        match = _CORE.search(word)
        core = match[0] if match else ""
        odd = _REPEATED.search(core) or (not core.isalpha() and _LETTER_RUN.search(core))
        found = [self.decode(core) if odd else core]
        if _DOUBLED.search(core):
            found.append(self.decode(core, doubled=True))
        if _LETTER_RUN.search(core):
            found += [self.decode(stretch, signs=False) for stretch in self._with_signs(word, *match.span())]
        return tuple(found)

    @staticmethod
    def _with_signs(word: str, start: int, end: int) -> list[str]:
        """The core of a word with the look-alike signs before it, after it, or both."""
        starts, ends = {start, len(word[:start].rstrip(_SIGNS))}, [end]
        # Features reach no further into a word, so more signs would not change them.
        while ends[-1] - end < BEGINNING[1] and (same := _SAME_SIGNS.match(word, ends[-1])):
            ends.append(same.end())
        return [word[a:b] for a in starts for b in ends if (a, b) != (start, end)]

    def of_text(self, text: str) -> list[int]:
        """The features of all words of a text; letters set apart are also read as one stretch."""
        text = text.lower()
        words = {word.strip(_PLAIN) for word in set(text.split())}
        found = set().union(*filter(None, map(self.of_word.__getitem__, words)))
        for apart in _APART.finditer(text):
            found.update(self.features(self.decode(" ".join(apart[0].split()))))
        return sorted(found)


def _beginnings(text: str) -> list[int]:
    """Feature slots, from 1, of the beginnings of all words in a restored text."""
    least, most = BEGINNING
    found = []
    for word in (text,) if text.isalpha() else _LETTER_RUN.findall(text):
        for n in range(least, min(most, len(word) + 1) + 1):
            beginning = word[:n] if n <= len(word) else word + "$"
            found.append(1 + xxh32_intdigest(beginning.encode("utf-8", "surrogatepass")) % ((1 << SLOT_BITS) - 1))
    return found


def train_toxicity(docs: DataFrame, labels: DataFrame, model: np.ndarray, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from at most ``rows`` documents labelled 1 (toxic) or 0."""

    def features():
        restorer = Restorer(model, _beginnings)

        def of(text: str) -> tuple[np.ndarray, np.ndarray]:
            ids = restorer.of_text(text)
            return np.array([0, *ids]), np.ones(len(ids) + 1)

        return of

    sample = labelled_sample(docs, labels, "toxic", rows)
    return train(sample, features, 1 << SLOT_BITS, Ftrl(alpha=1.0, l1=4.0, l2=0.1, epochs=5))


def toxicity_score(text, model: np.ndarray, weights: np.ndarray):
    """Column of scores from 0 to 1 for a text column; null and empty texts get the constant term's."""
    used = np.flatnonzero(weights)
    weight_of = dict(zip(used.tolist(), weights[used].tolist()))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(model, lambda word: [slot for slot in _beginnings(word) if slot in weight_of])
        for texts in batches:
            yield pd.Series([
                float(sigmoid(weight_of.get(0, 0.0) + sum(map(weight_of.__getitem__, restorer.of_text(text or "")))))
                for text in texts], dtype=float)

    return score(text)
