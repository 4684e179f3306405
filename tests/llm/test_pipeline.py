"""The corpus pipeline: each stage's decisions take effect."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_passes_documents_on(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source).checkpoint()
        assert docs.columns == columns
        seen[name] = docs
    assert 0 < seen["similar documents"].count() <= seen["quality rules"].count() < 200
    assert seen["secrets"].count() == seen["similar documents"].count()
    assert seen["secrets"].where(F.col("text").rlike("AKIA[A-Z0-9]{16}|[0-9a-f]{24}")).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    assert packed.where("start = 0").count() == docs.count()


def test_stages_take_nulls_and_empty_tables(spark, documents, data_dir):
    source = f"{data_dir}/sf0.001"
    for docs in (documents([None, "", "a b"], ids=[None, 1, 1]), documents([])):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, source).collect()


def test_different_texts_under_one_id_are_kept(spark, documents):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    docs = documents([one, two, one, three, three, two + " end"], ids=[7, 7, 3, None, None, 9])
    kept = corpus_pipeline.drop_similar(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, one), (7, two), (None, three)], key=str)
