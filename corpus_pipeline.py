"""Prepare a training corpus from the documents table, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm import mixing, quality_rules, secret_scan, sentencepiece_codec, simhash
from adspark.llm.common import fresh
from adspark.session import read_landing, warehouse_for, write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules. Null and empty texts fail; repeated rows stay."""
    return quality_rules.keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; those with a null id stay."""
    return simhash.keep_first(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced. A null source or language is an owner like others."""
    return secret_scan.redact(docs, F.concat_ws("/", "source", "lang"), F.col("source"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source has its share."""
    return mixing.repeat_documents(docs, mixing.cycle_weights())


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the sentence piece ids of their texts, in a new last column; null texts have none."""
    pieces = sentencepiece_codec.load_pieces(sentencepiece_codec.default_model())
    return sentencepiece_codec.encode_documents(docs, pieces, pieces_col=fresh(docs, "piece_ids"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each is written as Parquet and read again by the next."""
    docs = read_landing(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{warehouse_for(spark, sf_dir)}/corpus/stage_{i + 1}")
    return docs
