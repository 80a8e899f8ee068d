import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantlake.llm import mixing, nearest_neighbours, threshold_search, url_filters
from quantlake.llm.components import connected_components
from tests.llm.rows import documents, odd_texts, prose

VECTORS = "vec_id long, embedding array<float>, score string, rank int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in rows], VECTORS)


def some_vectors(count: int, length: int = 12):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=length).astype("f4").tolist()) for i in range(count)]
    rows += [(count + i, rows[0][1]) for i in range(30)]  # copies: ties
    odd = [None, [], [0.0] * length, [math.nan] * length, [math.inf] * length, [None] * length, [1.0]]
    return rows + [(10_000 + i, v) for i, v in enumerate(odd)]


def valid(rows, zero: bool):
    return [(i, np.array(v, float)) for i, v in rows
            if v and len(v) == 12 and None not in v and np.isfinite(v).all() and (zero or any(v))]


def is_query():
    return F.col("vec_id") % 20 == 0


def test_exact_products(spark):
    rows = some_vectors(300)
    found = {}
    for r in threshold_search.top_products(vectors(spark, rows), is_query(), 7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = [(i, np.floor(v * 1024).astype(int)) for i, v in valid(rows, zero=True)]
    expected = {q: sorted(((i, int(v @ w)) for i, w in whole if i != q), key=lambda p: (-p[1], p[0]))[:7]
                for q, v in whole if q % 20 == 0}
    assert found == expected


@pytest.mark.parametrize("search", [nearest_neighbours.nearest_neighbours, threshold_search.top_products])
def test_vectors_of_every_length_are_searched_among_themselves(spark, search):
    rows = [(i, [float(i + 1), 1.0 + i * i % 7] + [2.0] * (i % 10 == 0)) for i in range(301)]
    found = search(vectors(spark, rows), is_query(), 50).collect()
    length = {i: len(v) for i, v in rows}
    assert {r["query_id"] for r in found} == set(range(0, 301, 20)) and len(found) == 16 * 30
    assert all(length[r["query_id"]] == length[r["vec_id"]] == 3 for r in found)
    found = search(vectors(spark, rows), F.col("vec_id") == 101, 50).collect()
    assert len(found) == 50 and all(length[r["vec_id"]] == 2 for r in found)


def test_nearest_neighbours_recall_ties_and_distances(spark):
    rows = some_vectors(600)
    found = {}
    for r in nearest_neighbours.nearest_neighbours(vectors(spark, rows), is_query()).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = dict(valid(rows, zero=False))
    hits = []
    for q in [i for i in whole if i % 20 == 0]:
        best = sorted((float(np.linalg.norm(whole[q] - v)), i) for i, v in whole.items() if i != q)[:10]
        hits.append(len({i for _, i in best} & {i for i, _ in found[q]}) / 10)
        assert len(found[q]) == 10
        assert all(s == pytest.approx(np.linalg.norm(whole[q] - whole[i])) for i, s in found[q])
    assert np.mean(hits) >= 0.9
    assert [i for i, _ in found[0]] == list(range(600, 610))


def test_few_or_no_vectors(spark):
    few = vectors(spark, [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 1.0])])
    for search in (nearest_neighbours.nearest_neighbours, threshold_search.top_products):
        assert [r["vec_id"] for r in search(few, is_query()).orderBy("rank").collect()] == [2, 1]
        assert search(few.limit(0), is_query()).collect() == []


def test_mix_meets_targets(spark):
    texts = [prose(i, 5 + i * 7 % 90) for i in range(400)] + odd_texts()[:7]
    sources = {i: [None, "a", "b", "c", ""][min(4, i % 9)] for i in range(len(texts))}
    docs = documents(spark, texts, sources)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    size = {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    total = {s: sum(size[i] for i in size if sources[i] == s) for s in set(sources.values())}
    weight = dict(zip(sorted((s for s in total if s is not None)) + [None], [5, 2, 1, 5, 2]))
    left, open_, target = 1.5 * sum(total.values()), set(total), {}
    while True:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * total[s]}
        if not full:
            break
        for s in full:
            target[s] = 2 * total[s]
            left -= target[s]
        open_ -= full
    target |= {s: level * weight[s] for s in open_}
    taken = dict.fromkeys(total, 0)
    for r in rows:
        s = sources[r["doc_id"]]
        assert r["size"] == size[r["doc_id"]] and r["source_size"] == total[s]
        assert r["target"] == pytest.approx(target[s]) and 0 <= r["copies"] <= 2
        taken[s] += r["copies"] * r["size"]
    assert all(abs(taken[s] - target[s]) <= 50 for s in total)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    assert mixing.mix_sources(documents(spark, odd_texts())).count() == len(odd_texts())
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_balanced_rates_with_unequal_starts(spark):
    """With starting rates of 0.5 and 1.5, one part meets the limit and the other takes the rest."""
    cells = spark.createDataFrame([("a", 0.5, 100), ("a", 1.5, 100)], "source string, start double, size long")
    targets = spark.createDataFrame([("a", 300.0)], "source string, target double")
    tilt = mixing.balanced_rates(cells, targets).first()["tilt"]
    assert sum(min(2.0, start * tilt) * 100 for start in (0.5, 1.5)) == pytest.approx(300.0)


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (-5, 159), (0, 1)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {found.get(i, i) for i in range(41)} == {0}
    assert {found.get(i, i) for i in [-5, *range(100, 160)]} == {-5}
    assert 200 not in found


def day(n):
    return dt.datetime(2026, 1, n)


def test_captures_meet_the_list_of_their_day(spark):
    entries = spark.createDataFrame([
        ("bad.example", "spam", day(5), 1), ("bad.example", None, day(10), 1), (" BAD.example/ ", "spam", day(20), 1),
        ("example", "tld", day(1), 1), ("bad.example/ads", "ads", day(1), 1), (None, "x", day(1), 1), ("y", "x", None, 1),
        ("twice.example", "b", day(3), 1), ("twice.example", "a", day(3), 1),
    ], "pattern string, category string, listed_at timestamp, url int")
    captures = spark.createDataFrame([
        (1, "http://www.BAD.example:80/x?q", day(4)), (2, "http://www.bad.example/x", day(5)), (3, "//u@bad.example", day(10)),
        (4, "https://bad.example/Ads/1", day(7)), (5, "https://notbad.test/", day(7)), (6, None, day(7)), (6, None, day(7)),
        (7, "http://bad.example", None), (8, "twice.example", day(4)), (9, "http://twice.example#x", day(4)),
        (2, "http://www.bad.example/x", day(5)), (10, "http://bad.example./", day(25)),
    ], "page_id long, url string, fetched_at timestamp").withColumn("pattern", F.lit("clash"))
    rows = url_filters.filter_captures(captures, entries).collect()
    assert sorted(r["page_id"] for r in rows) == [1, 2, 2, 3, 4, 5, 6, 6, 7, 8, 9, 10]
    assert {r["page_id"]: r["category"] for r in rows} == {
        1: "tld", 2: "spam", 3: "tld", 4: "ads", 5: None, 6: None, 7: None, 8: None, 9: "b", 10: "spam"}
    assert all(r["blocked"] == (r["category"] is not None) for r in rows)
    assert url_filters.filter_captures(captures.limit(0), entries).collect() == []
    assert not any(r["blocked"] for r in url_filters.filter_captures(captures, entries.limit(0)).collect())


def test_entries_match_at_any_depth(spark):
    entries = spark.createDataFrame([
        ("deep.example/a/b/c", "three", day(1)), ("deep.example/a/b/c/d/e/", "five", day(1)), ("deep.example/a", "one", day(1)),
    ], "pattern string, category string, listed_at timestamp")
    paths = ["a/b/c", "a/b/c/d/x", "a/b/c/d/e/f?g", "a/b/x", "b/c"]
    captures = spark.createDataFrame(
        [(i, f"http://www.deep.example/{p}", day(2)) for i, p in enumerate(paths)], "page_id long, url string, fetched_at timestamp")
    rows = url_filters.filter_captures(captures, entries).collect()
    assert {r["page_id"]: r["category"] for r in rows} == {0: "three", 1: "three", 2: "five", 3: "one", 4: None}
