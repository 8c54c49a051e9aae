"""From raw documents to packed training sequences.

Toxic documents go, then those that don't read like running text, then all but
one of each group of near copies.  Secrets in the rest are blanked out, and the
texts are packed into sequences of related documents.

Each stage takes the session, the documents that the stage before it kept, and
the data folder for further tables.  All but the last return documents again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm import jobs, packing, quality, secrets, simhash, toxicity
from pregao.storage import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not call toxic."""
    model = toxicity.fit_toxicity(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, docs) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with enough and varied words and a usual perplexity for their language."""
    return quality.good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    hidden = docs.withColumn("text", secrets.hide_secrets(F.col("text")))
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of a fixed number of tokens."""
    return packing.pack_related(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``, each written to the shared folder and read again."""
    docs, folder = jobs.table(spark, sf_dir, "documents"), f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
