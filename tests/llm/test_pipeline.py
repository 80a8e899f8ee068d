from collections import Counter

import pyspark.sql.functions as F

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, prose


def test_stages_in_order_on_odd_rows(spark, tmp_path):
    """The key is made up for the test."""
    texts = [*odd_texts(), prose(1, 300), prose(1, 300), "api_key=" + "a1B2" * 8 + " " + prose(2, 50)]
    docs = documents(spark, texts, {i: "ab"[i % 2] for i in range(9)})
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder).cache()
        assert kept.columns == list(corpus_pipeline.COLUMNS)
        assert kept.join(before, "doc_id", "left_anti").count() == 0
    assert kept.where(F.col("text").contains("a1B2")).count() == 0
    assert kept.where(F.col("doc_id") == 11).count() == 0
    result = corpus_pipeline.run(spark, folder)
    assert result.count() == kept.count()
    assert corpus_pipeline.encode(spark, docs.limit(0), folder).count() == 0


def test_repeated_and_missing_ids(spark, tmp_path):
    """One of each group stays whatever its ids are, and every row gets the copies that are due to it."""
    rows = [(1, prose(1, 90)), (1, prose(1, 90)), (1, prose(2, 90)), (None, prose(1, 90)), (None, prose(3, 90)),
            (None, prose(3, 90)), (5, prose(4, 90)), (4, prose(4, 90))]
    docs = spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted(
        [(1, prose(1, 90)), (1, prose(2, 90)), (0, prose(3, 90)), (4, prose(4, 90))])
    # One source gets 150 % of its words: 12 copies of 8 equally long rows, at most 2 of each.
    mixed = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    taken = Counter(r["text"] for r in mixed)
    assert len(mixed) == 12 and all(taken[text] <= 2 * n for text, n in Counter(text for _, text in rows).items())
