import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedforge.llm.runtime import stored


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    """A small corpus with odd rows and with columns named like those the stages use."""
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    some = docs.where("doc_id = 3").first()
    odd = [(None, some.text), (3, some.text), (3, some.text), (9001, None), (9002, ""), (9003, some.text), (9004, "short")]
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True)
    for name in ("new_text", "new_id", "kept", "kept_id", "kept_text", "batch"):
        docs = docs.withColumn(name, F.lit("own"))
    return folder, stored(spark, docs, "corpus")


def test_all_stages_keep_the_columns_and_drop_what_they_should(spark, corpus):
    folder, docs = corpus
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, folder), name)
        assert docs.columns == columns
        after = docs.count()
        assert 0 < after <= before
        assert docs.where("new_text = 'own'").count() == after
        if name == "near_duplicates":
            ids = [r.doc_id for r in docs.select("doc_id").collect()]
            assert len(set(ids)) == len(ids) and None not in ids
            assert 9003 not in ids  # a copy of document 3
        before = after
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in docs.collect()}
    room = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert room.get(p.sequence_id, 0) == p.offset
        room[p.sequence_id] = p.offset + p.length
    assert max(room.values()) <= 2048


def test_stages_on_an_empty_table(spark, corpus):
    folder, docs = corpus
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), folder).count() == 0
