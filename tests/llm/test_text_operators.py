import hashlib
import itertools
import math
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash

from quantlake.llm import byte_bpe, quality_classifier, secret_scan, simhash_dedup, substring_dedup, toxicity
from tests.llm.rows import documents, odd_texts, prose

LABELS = "doc_id long, quality int, toxic int"


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


# Byte-level BPE


def test_tokens_equal_those_of_the_public_library(spark):
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    expected = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*odd_texts(), "<|endoftext|>", "it's 2024!!  ok\n\n", "\x00\x7f", "ÿ" * 300, prose(1, 500)]
    rows = {r["doc_id"]: r for r in byte_bpe.encode_documents(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        ids = expected.encode_ordinary(text or "")
        assert bytes(rows[i]["token_ids"]) == struct.pack(f"<{len(ids)}I", *ids)
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["decoded_sha256"] == sha((text or "").encode())


def test_encoding_no_documents(spark):
    assert byte_bpe.encode_documents(documents(spark, ["a"]).limit(0)).collect() == []


# Secrets. The credentials below are made up for these tests.


def plain_spans(text):
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return found + [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]


def test_fixed_kinds_and_random_strings(spark):
    random_key = "qX7vR2mZk9LpT4wYb8NcJ6sHd3FgA5eU"
    texts = [
        "PassWord : 'abcdefgh1' and token: token: abcdefgh12", "AKIAABCDEFGHIJKL AKIAAKIA", "f" * 31 + " " + "0a" * 16,
        f"é🙂 key {random_key} end", "internationalization_of_the_long_identifier", "d41d8cd9-8f00-b204-e980-0998ecf8427e",
        "ſecret=abcdefghij", "secret=short", *odd_texts(),
    ]
    rows = documents(spark, texts).select("doc_id", secret_scan.secret_spans("text").alias("s")).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        spans = [tuple(s) for s in row["s"]]
        assert sorted(s for s in spans if s[0] != "random") == sorted(plain_spans(text))
        assert spans == sorted(spans, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))
    by_id = {r["doc_id"]: [s for s in r["s"] if s["kind"] == "random"] for r in rows}
    assert [texts[3][s["start"]:s["end"]] for s in by_id[3]] == [random_key]
    assert all(not by_id[i] for i in by_id if i != 3)


def test_redaction_keeps_the_rest(spark):
    texts = ["token = \"" + "ab12" * 10 + "\" stays", None, "", "nothing here"]
    rows = documents(spark, texts).select("doc_id", secret_scan.redacted("text").alias("t")).collect()
    assert {r["doc_id"]: r["t"] for r in rows} == {
        0: "token = \"[secret]\" stays", 1: None, 2: "", 3: "nothing here"}


# SimHash


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("divide_from", [2, 256])
def test_near_fingerprints_connect_every_close_pair(spark, divide_from):
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 2**63, 12).tolist()
    prints = {0, 2**64 - 1}
    for c in centres:
        for _ in range(12):
            flips = draw.choice(64, draw.integers(0, 5), replace=False)
            prints.add(c ^ sum(1 << int(b) for b in flips))
    prints = sorted(prints)
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = simhash_dedup.near_fingerprints(
        spark.createDataFrame([(p,) for p in signed], "fp long"), divide_from=divide_from).collect()
    root = {p: p for p in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= 3
        root[find(a)] = find(b)
    for i, a in enumerate(signed):
        for b in signed[i + 1:]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                assert find(a) == find(b)


def test_near_duplicate_groups(spark):
    base = prose(5, 400)
    texts = [*odd_texts(), base, base.upper(), base + " more", prose(6, 400)]
    rows = {r["doc_id"]: r for r in simhash_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    prints = [plain_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    component[i] = component[j] = min(component[i], component[j])
    assert {i: (rows[i]["fingerprint"], rows[i]["component_id"]) for i in rows} == {
        i: (f"{p:016x}", component[i]) for i, p in enumerate(prints)}


# Repeated passages


def plain_removal(texts, window):
    first, out = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone, own = set(), []
        for a in range(len(words) - window + 1):
            key = tuple(words[a:a + window])
            own.append(key)
            if first.get(key, i) < i:
                gone.update(range(a, a + window))
        for key in own:
            first.setdefault(key, i)
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone)
        out[i] = (len(words), len(gone), sha(kept), kept.decode())
    return out


@pytest.mark.parametrize("indexed_words", [300, 1_000_000])
def test_repeats_go_from_later_documents(spark, monkeypatch, indexed_words):
    monkeypatch.setattr(substring_dedup, "INDEXED_WORDS", indexed_words)
    passage = prose(7, 80)
    texts = [t for t in odd_texts() if len(t or "") < 30_000]
    texts += [prose(8, 60), passage, prose(9, 30) + " " + passage + " " + prose(10, 30), passage[:200], passage + " " + passage]
    texts += [prose(i, 20) + " " + passage for i in range(20, 40)] + [prose(8, 60).replace(" ", "\n")]
    rows = substring_dedup.remove_repeats(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"], r["text"]) for r in rows} == plain_removal(texts, 50)


def test_text_around_a_widespread_line_is_dealt_out(spark, monkeypatch):
    """No hash brings more text to one search than an index holds, and no repeat is lost."""
    limit, search_shard = 2_000, substring_dedup._search_shard

    def strict(window):
        search = search_shard(window)

        def run(batches):
            rows = list(batches)
            words = Counter()
            for batch in rows:
                for key, text in zip(batch["key"], batch["words"]):
                    words[key] += len(text.split())
            assert max(words.values(), default=0) <= limit
            yield from search(iter(rows))

        return run

    monkeypatch.setattr(substring_dedup, "INDEXED_WORDS", limit)
    monkeypatch.setattr(substring_dedup, "_search_shard", strict)
    line = prose(7, 45)
    texts = [f"{prose(i % 90, 60)} {line} {prose(i % 90 + 500, 60)}" for i in range(100)]
    rows = substring_dedup.remove_repeats(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"], r["text"]) for r in rows} == plain_removal(texts, 50)


@pytest.mark.parametrize("indexed_words", [300, 1_000_000])
def test_missing_and_repeated_ids_have_their_own_rules(spark, monkeypatch, indexed_words):
    monkeypatch.setattr(substring_dedup, "INDEXED_WORDS", indexed_words)
    passage, other = prose(1, 80), prose(2, 70)
    rows = [(None, passage), (3, passage), (3, f"new {passage}"), (3, passage), (7, f"{other} {passage}"), (None, other)]
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found) == sorted(
        [(0, passage), (0, other), (3, passage), (3, passage), (3, f"new {passage}"), (7, other)])


def test_no_documents_no_repeats(spark):
    assert substring_dedup.remove_repeats(documents(spark, ["a"]).limit(0)).collect() == []


# Classifiers. The insults are what the scorer has to find.


def test_quality_and_toxicity_on_held_out_rows(spark):
    noisy = lambda i: " ".join(w + "%%%" for w in prose(i, 60).split())
    insult = lambda i: prose(i, 40) + " stupid loser " + prose(i + 1, 20)
    texts = [noisy(i) if i % 4 == 0 else insult(i) if i % 4 == 1 else prose(i, 60) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 4 == 1)) for i in range(180)] + [(500, 1, None)], LABELS)
    disguised = [prose(900, 40) + " $tup1d l0ser", prose(901, 40) + " s t u p i d l-o-s-e-r", None, ""]
    docs = documents(spark, texts + disguised)
    quality = quality_classifier.train_quality(docs, labels)
    model = toxicity.character_model(docs)
    toxic = toxicity.train_toxicity(docs, labels, model)
    rows = docs.select(
        "doc_id", quality_classifier.quality_score("text", quality).alias("q"),
        toxicity.toxicity_score("text", model, toxic).alias("t")).collect()
    assert all(0 <= r["q"] <= 1 and 0 <= r["t"] <= 1 for r in rows)
    by_id = {r["doc_id"]: r for r in rows}
    new = range(180, 240)
    assert np.mean([(by_id[i]["q"] >= 0.3) == (i % 4 != 0) for i in new]) > 0.95
    assert np.mean([(by_id[i]["t"] >= 0.5) == (i % 4 == 1) for i in new]) > 0.95
    assert by_id[240]["t"] > 0.5 and by_id[241]["t"] > 0.5


def test_classifiers_without_rows_or_labels(spark):
    docs = documents(spark, ["a b", None])
    none = spark.createDataFrame([], LABELS)
    weights = quality_classifier.train_quality(docs, none)
    assert [r[0] for r in docs.select(quality_classifier.quality_score("text", weights)).collect()] == [0.5, 0.5]
    model = toxicity.character_model(docs.limit(0))
    assert np.allclose(model, math.log(toxicity.SYMBOLS))


def restored(model, text: str) -> set[str]:
    """Every reading that the scorer sees."""
    seen = []
    toxicity.Restorer(model, lambda reading: seen.append(reading) or ()).of_text(text)
    return set(seen)


@pytest.mark.parametrize("doubled, signs", [(False, True), (True, True), (True, False)])
def test_decoding_finds_the_cheapest_of_all_readings(doubled, signs):
    """Against every reading of short made-up words, under a random model."""
    size, draw = toxicity.SYMBOLS, random.Random(4)
    model = np.random.default_rng(4).uniform(0.1, 5, (size, size, size))

    def all_readings(text):
        options = []
        for i, char in enumerate(text):
            letters = [(x, toxicity.LOOKALIKE_COST) for x in toxicity.LOOKALIKES.get(char, "")]
            found = letters if not signs and letters and not char.isalnum() else [(char, 0.0), *letters]
            again = i > 0 and text[i - 1] == char
            three = again and (text[i - 2:i - 1] == char or text[i + 1:i + 2] == char)
            if char in toxicity.SEPARATORS or three or (doubled and again and char.isalpha()):
                found = [*found, ("", toxicity.SKIP_COST)]
            options.append(found)
        for chosen in itertools.product(*options):
            reading = "".join(char for char, _ in chosen)
            symbols = [0, 0, *(0 if c == " " else toxicity._symbol(c) for c in reading), 0]
            yield sum(price for _, price in chosen) + sum(model[x] for x in zip(symbols, symbols[1:], symbols[2:])), reading

    restorer = toxicity.Restorer(model, lambda reading: ())
    for _ in range(150):
        text = "".join(draw.choice("aabs51$!-. é") for _ in range(draw.randrange(1, 7)))
        cost = {}
        for price, reading in all_readings(text):
            cost[reading] = min(price, cost.get(reading, price))
        # Two signs may cost the same.
        assert cost[restorer.decode(text, doubled, signs)] == pytest.approx(min(cost.values()))


def test_restoring_disguised_words(spark):
    docs = documents(spark, ["the idiot and the other idiot are stupid today 2024 b2b"] * 5)
    words = restored(toxicity.character_model(docs), "1D10T i.d.i.o.t idiooooot 2024 plain")
    assert {"idiot", "2024", "plain"} == words


@pytest.mark.parametrize("disguised, word", [
    ("a$$", "ass"), ("a$$!!", "ass"), ("5h!+", "shit"), ("!diot", "idiot"), ("iddiott", "idiot"), ("a s s", "ass"),
    ("i  d  i  o  t", "idiot"), ("idiot!", "idiot"), ("letter", "letter"),
])
def test_disguises_at_word_ends_doubled_and_set_apart(spark, disguised, word):
    """The texts are made up for the test."""
    model = toxicity.character_model(documents(spark, ["the idiot and the ass are a shit letter today!"] * 5))
    assert word in restored(model, disguised)
