"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm import (
    codes,
    copies,
    extraction,
    licenses,
    packing,
    personal,
    pieces,
    quality,
    resampling,
    secrets,
    simhash,
    toxicity,
    vectors,
)

FOLDS = 5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the words, variety and perplexity of running text."""
    return quality.score_quality(table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licenses.license_labels(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["start"])).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("phrases", lambda p: p["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and the digest of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = table(spark, data_dir, "documents").select("doc_id", pieces.encoded_and_decoded(F.col("text"), model).alias("coded"))
    return encoded.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs = table(spark, data_dir, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS))
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(fold != 0))
    scored = docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
                         toxicity.toxicity_score(model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies of every embedding, and which vector of each group is kept."""
    return vectors.linked_vectors(table(spark, data_dir, "embeddings"))


def personal_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document, plain or disguised."""
    found = table(spark, data_dir, "documents").select("doc_id", personal.personal_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: s["plain"])
    return found.select(
        "doc_id", *(count_kind(plain, kind).alias(f"n_{kind}") for kind in personal.KINDS),
        F.sha2(span_text(plain).cast("binary"), 256).alias("base_sha256"), span_text(F.col("found")).alias("spans"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = table(spark, data_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    common = [rule.kind for rule in secrets.COMMON]
    usual = F.filter("found", lambda s: s["kind"].isin(common))
    return found.select(
        "doc_id", *(count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in common),
        F.sha2(span_text(usual).cast("binary"), 256).alias("base_sha256"), span_text(F.col("found")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing_digests(packing.pack_related(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")))


def packing_digests(pieces_: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces_.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return extraction.main_texts(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short code of every embedding, and the error of each and of all with its label."""
    return codes.compress(table(spark, data_dir, "embeddings")).drop("label")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every document, of those with equal texts."""
    return copies.exact_copies(table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn to resemble the benchmark texts in their words."""
    drawn = resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn.withColumnRenamed("n_words", "n_features")
