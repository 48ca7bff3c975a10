"""The corpus pipeline keeps good documents once and packs what is left."""

import pytest

import corpus_pipeline


def test_pipeline(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, folder), "tests")
        assert docs.columns == documents.columns and docs.dtypes == documents.dtypes, name
    packed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").collect()}
    assert 0 < len(ids) < documents.count()
    assert ids == {r.doc_id for r in docs.select("doc_id").collect()}


@pytest.mark.parametrize("rows", [0, 20])
def test_pipeline_on_odd_rows(spark, odd_documents, labels, scratch, rows):
    """NULLs, repeated rows, very long texts and columns named like working columns; also no documents at all."""
    long = spark.createDataFrame([(i, " ".join(f"w{i * j % 997}" for j in range(1, 90)), "en") for i in range(20, 30)], "doc_id bigint, text string, lang string")
    documents = odd_documents.unionByName(long, allowMissingColumns=True).limit(rows)
    documents.write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == (set(range(20, 30)) if rows else set())
