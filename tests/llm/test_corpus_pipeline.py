import os

import corpus_pipeline
from fleetlens.llm.jobs import table


def test_pipeline_over_odd_rows(spark, odd):
    docs = table(spark, odd, "documents")
    kept = corpus_pipeline.keep_good(spark, docs, odd)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    rows = corpus_pipeline.run(spark, odd)
    assert rows.count() > 0 and rows.where("length > 1024 or length < 1").count() == 0
    ids = {r.doc_id for r in rows.select("doc_id").distinct().collect()}
    assert ids <= {r.doc_id for r in docs.select("doc_id").collect()}


def test_stages_survive_an_empty_table(spark, sf0001):
    docs = table(spark, sf0001, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0, name


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(7, a)] * 50 + [(3, a), (None, a)] + [(None, b)] * 20 + [(5, c), (5, c), (5, b + " " + c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, a), (None, b), (5, c), (5, b + " " + c)], key=str)
