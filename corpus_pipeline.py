"""From raw documents to packed training sequences, one stage after the other.

Each stage is a function of (session, documents, data folder). What it returns is written
as Parquet and read again as the next stage's documents, so a lost executor never costs
more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm import credentials, quality, queries, simhash
from meterlens.llm.common import stored, table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    score = "_score_" + "_".join(docs.columns)
    scored = quality.with_quality(docs, queries.quality_weights(spark, data_dir, docs), "text", score)
    return scored.where(F.col(score) >= 0.3).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHashes of 3-word shingles link at 3 bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    clean = credentials.redact(docs, credentials.learn_formats(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources reach their target weights."""
    return queries.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents' tokens into sequences of 1024; ``ids`` holds them as little-endian 32-bit numbers."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
