"""The stages from raw documents to packed sequences, over a whole small table."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_packs_every_kept_document_whole(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001).cache()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert 0 < packed.count() < docs.count() and packed.where("n <> all").count() == 0
    assert packed.join(docs, "doc_id", "left_anti").count() == 0
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_secrets_are_hidden_without_a_length_column(spark):
    # A credential made up for the test.
    docs = spark.createDataFrame([(1, "password = hunter2hunter2 ok"), (2, None)], "doc_id long, text string")
    hidden = {r.doc_id: r.text for r in corpus_pipeline.hide_secrets(spark, docs, "").collect()}
    assert "hunter2" not in hidden[1] and hidden[1].endswith(" ok")
