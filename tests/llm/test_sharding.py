"""Sharding against its own law: keys decide, slots have no gaps, growth moves rows only to the new shard."""

from collections import Counter

import pytest

from quantlake.llm.queries import document_shards
from quantlake.llm.sharding import shard_records, write_shards
from tests.llm.rows import documents, odd_texts


@pytest.fixture(scope="module")
def records(spark):
    """Made-up records: repeated keys, missing keys and columns named like results."""
    rows = [(i % 900 if i % 50 else None, f"t{i % 7}", i) for i in range(3000)]
    return spark.createDataFrame(rows, "id long, shard string, row int")


def test_growth_moves_records_only_to_the_new_shard(spark, records):
    weights = [1.0, 2.0, 1.0]
    now = shard_records(records, "id", weights)
    assert now.columns == ["id", "row", "shard", "slot", "grown_shard"]
    grown = {r["row"]: r["shard"] for r in shard_records(records, "id", [*weights, 1.0]).collect()}
    rows = now.collect()
    assert len(rows) == len(grown) == 3000
    assert all(r["grown_shard"] == grown[r["row"]] and grown[r["row"]] in (r["shard"], 3) for r in rows)
    assert 0.1 < sum(r["grown_shard"] == 3 for r in rows) / 3000 < 0.3
    by_key = {}
    for r in rows:
        assert by_key.setdefault(r["id"], r["shard"]) == r["shard"]
    sizes = Counter(by_key.values())
    assert 0.4 < sizes[1] / len(by_key) < 0.6
    for shard, size in Counter(r["shard"] for r in rows).items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))


def test_keys_keep_their_shard_whatever_the_partitions(spark, records):
    first = {r["row"]: r["shard"] for r in shard_records(records.repartition(7), "id", [1.0] * 5).collect()}
    assert first == {r["row"]: r["shard"] for r in shard_records(records.coalesce(1), "id", [1.0] * 5).collect()}


def test_written_shards_hold_every_record_in_files_of_a_bounded_size(spark, records, tmp_path):
    write_shards(shard_records(records, "id", [1.0, 1.0]), str(tmp_path / "out"), file_rows=400)
    for folder in (tmp_path / "out").glob("shard=*"):
        sizes = [spark.read.parquet(str(f)).count() for f in folder.glob("*.parquet")]
        assert max(sizes) == 400 and len(sizes) == -(-sum(sizes) // 400)
    assert spark.read.parquet(str(tmp_path / "out")).select("row").distinct().count() == 3000


def test_documents_are_measured_and_placed(spark, tmp_path):
    texts = odd_texts()
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in document_shards(spark, str(tmp_path)).collect()}
    assert [rows[i]["size"] for i in range(len(texts))] == [16 + len((t or "").encode()) for t in texts]
    assert rows[0]["text_crc32"] == 0 and rows[3]["text_crc32"] == 2053932785
    assert shard_records(documents(spark, texts).limit(0), "doc_id", [1.0]).count() == 0
