"""Jobs of (spark, folder) that run the operators over the folder's whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerovault.llm import (balanced_packing, inner_product, judged_secrets, line_chunks, mixing, packing, preference,
                           repetition, simhash, suffix_tree, token_alignment, toxicity)
from aerovault.llm.labelled import remainder
from aerovault.session import cut_lineage


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix by source takes, repeats counted."""
    docs = cut_lineage(_read(spark, sf_dir, "documents").select("doc_id", "source", mixing.count_words("text").alias("size")))
    return mixing.mix(docs, F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(_read(spark, sf_dir, "documents"))


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences, with a checksum of its ids."""
    pieces = packing.cut_into_pieces(_read(spark, sf_dir, "documents"))
    pieces = cut_lineage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packing.pack(pieces)


def pack_balanced_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of similar training cost, with a checksum of its ids."""
    pieces = balanced_packing.pack_balanced(_read(spark, sf_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are."""
    return token_alignment.weigh_links(_read(spark, sf_dir, "documents"))


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds too."""
    return line_chunks.remove_repeats(_read(spark, sf_dir, "documents"))


def repetition_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The repetition figures of every document and whether the quality rules keep it."""
    return repetition.apply_rules(_read(spark, sf_dir, "documents")).drop("text", "lang", "source", "n_chars")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs, labels = _read(spark, sf_dir, "documents"), _read(spark, sf_dir, "labels")
    model = preference.learn(docs, labels.where(remainder("doc_id", 5) != 0))
    return preference.add_scores(docs.select("doc_id", "text", (remainder("doc_id", 5) == 0).alias("held_out")), model).drop("text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs, labels = _read(spark, sf_dir, "documents"), _read(spark, sf_dir, "labels")
    model = toxicity.learn(docs, labels.where(remainder("doc_id", 5) != 0))
    return toxicity.add_scores(docs.select("doc_id", "text", (remainder("doc_id", 5) == 0).alias("held_out")), model).drop("text")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the support documents hold live passwords and keys, without the secrets themselves."""
    found = cut_lineage(judged_secrets.candidates(_read(spark, sf_dir, "support_documents")))
    model = judged_secrets.learn(judged_secrets.judged(found, _read(spark, sf_dir, "secret_labels")))
    return judged_secrets.live_secrets(found, model).select("doc_id", "position", F.length("value").alias("length"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = _read(spark, sf_dir, "embeddings").select(
        "vec_id", inner_product.whole_numbers("embedding", 1024).alias("numbers"))
    return inner_product.top_products(vectors, vectors.where("vec_id % 100 = 0"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of every document under a suffix tree learned from nine tenths of them."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text", (remainder("doc_id", 10) != 0).alias("training"))
    return suffix_tree.score_documents(docs, "training").withColumn("held_out", remainder("doc_id", 10) == 0)
