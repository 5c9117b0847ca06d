"""One query per corpus operator: applies it to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (collocations, credential_links, decontamination, inner_products, licenses, personal_data,
                           quality_rules, resampling, sentencepiece_scan, sharding, simhash, toxicity)
from tillsight.llm.storage import read_table

TOKENIZER_FILE = "piece_bpe_32k.model"
SHARDS = 40
SHINGLE_WORDS = 3
FINGERPRINT_BITS = 2


def tokenizer_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return file.read()


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the CRC-32 of the text decoded from them."""
    model = tokenizer_model()
    encoded = sentencepiece_scan.encode(read_table(spark, data_dir, "documents"), model)
    return sentencepiece_scan.decode(encoded, model).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"), "token_ids")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once one more is added."""
    docs, tree = read_table(spark, data_dir, "documents"), sharding.shard_tree(SHARDS)
    grown = sharding.shard_of(F.col("doc_id"), sharding.with_new_region(tree, SHARDS))
    return sharding.assign(docs, tree).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-rule verdict and text statistics of every document."""
    return quality_rules.clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document's text says it is under."""
    return licenses.license_notices(read_table(spark, data_dir, "documents"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn by importance resampling towards those labelled good."""
    docs = read_table(spark, data_dir, "documents")
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return resampling.resampled_ids(docs, good)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with linked parts of credentials."""
    return credential_links.find_secrets(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or edited."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    labels = read_table(spark, data_dir, "labels").where(fold != 0)
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the certain spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.col("certain.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    order = F.array(*map(F.lit, personal_data.KINDS))
    ranked = F.transform(F.concat("certain", "added"), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select("doc_id", *counts, F.sha2(personal_data.as_text(F.col("certain")), 256).alias("base_sha256"),
                        personal_data.as_text(F.array_sort(ranked)).alias("spans"))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding the five others with the largest inner product, components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.when(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), steps).alias("vector"))
    return inner_products.largest_products(vectors, F.col("vec_id") % 50 == 0)
