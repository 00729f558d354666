"""The pipeline's stages one after another: each leaves clean documents alone."""

from __future__ import annotations

import corpus_pipeline
from rinkcast.llm import jobs


def test_stages_keep_one_clean_document_of_each(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    encoded = corpus_pipeline.run(spark, sf001)
    kept = {r.doc_id for r in encoded.select("doc_id").collect()}
    leaks = {r.doc_id for r in jobs.contaminated_documents(spark, sf001).collect()}
    good = {r.doc_id for r in jobs.document_quality(spark, sf001).where("predicted = 1").collect()}
    assert 0 < len(kept) < documents.count()
    assert kept <= good - leaks
    alone = {r.component_id for r in jobs.near_duplicate_components(spark, sf001)
             .groupBy("component_id").count().where("count = 1").collect()}
    assert (alone & good) - leaks <= kept


def test_stages_keep_the_columns_and_take_empty_input(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents.limit(0), sf001).columns == documents.columns
        assert stage(spark, documents.limit(0), sf001).count() == 0


def test_missing_and_repeated_ids_leave_one_row_of_each_text(spark, sf001):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    docs = spark.createDataFrame([(5, a), (5, b), (1, a), (1, a), (None, a), (None, c), (None, c)], "doc_id long, text string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        left = [tuple(r) for r in stage(spark, docs.repartition(3), sf001).collect()]
        assert sorted(left, key=lambda r: r[1]) == [(1, a), (5, b), (None, c)]


def test_a_leak_takes_only_its_own_row(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    docs = spark.createDataFrame([(5, item), (5, "clean"), (None, item), (None, "clean too")], "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, sf001).collect()
    assert sorted(r.text for r in left) == ["clean", "clean too"]


def test_input_columns_keep_their_values(spark, sf001):
    text = " ".join(f"clean{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, "r", "s", 5.0)], "doc_id long, text string, row string, _row string, score double")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert [tuple(r) for r in stage(spark, docs, sf001).collect()] == [(1, text, "r", "s", 5.0)]
