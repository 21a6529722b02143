"""Jobs that apply the text operators to the tables of a folder with their production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm import (
    decontamination, embedding_dedup, mixing, pii, quality_rules, secret_scan, sentencepiece_codec, simhash,
    substring_dedup, suffix_dedup,
)
from adspark.session import read_landing


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    rows = suffix_dedup.remove_repeats(read_landing(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["stop"] - r["start"])
    return rows.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 13-word passages of earlier ones."""
    rows = substring_dedup.remove_passages(read_landing(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    rows = quality_rules.ledger(read_landing(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"),
                       "failed_rules")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_landing(spark, folder, "documents"))


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with how many of them look live or are copied examples.

    A source stands for the owner, its documents in one language for a repository.
    """
    rows = secret_scan.scan(read_landing(spark, folder, "documents"), F.concat_ws("/", "source", "lang"), F.col("source"))
    known = F.filter("secrets", lambda s: s["rank"] < 3)

    def count(field: str, value: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s[field] == value)).cast("bigint")

    return rows.select("doc_id", count("kind", "assign").alias("n_assign"), count("kind", "access").alias("n_access"),
                       count("kind", "hex").alias("n_hex"),
                       F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"),
                       secret_scan.span_list(F.col("secrets")).alias("spans"),
                       count("verdict", "live").alias("n_live"), count("verdict", "example").alias("n_example"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of all sources takes, at one and a half times the corpus size."""
    mixed = mixing.mix(read_landing(spark, folder, "documents"), mixing.word_count(), mixing.cycle_weights())
    return mixed.select("doc_id", "mix.*")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sentence piece ids of every whole document, and the digest of the text that they decode to."""
    pieces = sentencepiece_codec.load_pieces(sentencepiece_codec.default_model())
    docs = read_landing(spark, folder, "documents").select("doc_id", "text")
    encoded = sentencepiece_codec.encode_documents(docs, pieces).select("doc_id", "piece_ids")
    decoded = sentencepiece_codec.decode_documents(encoded, pieces)
    return decoded.select("doc_id", F.size("piece_ids").cast("bigint").alias("n_pieces"), "piece_ids",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    rows = pii.find(read_landing(spark, folder, "documents"))
    strict = F.filter("spans", lambda s: s["rank"] < pii.STRICT)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return rows.select("doc_id", *map(count, pii.KINDS[:pii.STRICT]), F.sha2(pii.span_list(strict), 256).alias("base_sha256"),
                       pii.span_list(F.col("spans")).alias("spans"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding."""
    return embedding_dedup.near_vectors(read_landing(spark, folder, "embeddings"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    found = decontamination.find_passages(read_landing(spark, folder, "documents"), read_landing(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
