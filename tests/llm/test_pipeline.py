"""All stages of the corpus pipeline, one after another."""

import corpus_pipeline
from storyfeed.llm import packing


def test_documents_become_packed_sequences(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, ids = docs, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder).cache()
        left = {r.doc_id for r in kept.select("doc_id").collect()}
        assert kept.columns == docs.columns and left and left <= ids, name
        ids = left
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids
    fill = packed.groupBy("sequence_id").sum("length").collect()
    assert max(r[1] for r in fill) <= packing.SEQUENCE_LENGTH
