"""Text operators run over a data folder, one function a question.

Each takes a session and a folder with the tables ``documents``, ``labels``,
``embeddings`` and ``pages`` as Parquet, and covers all of the table's rows.
"""

from __future__ import annotations

import hashlib
import os
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm import credentials, html, language_model, minhash, mixing, neighbours, packing, quality, simhash, word_pieces
from meterlens.llm.common import stored, table
from meterlens.llm.tokens import Tokenizer


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest doc_id of its near-duplicate group."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    prints = simhash.with_fingerprints(docs, "text", "fingerprint")
    prints = stored(prints.select(F.col("doc_id").alias("id"), "fingerprint"), "prints")
    return simhash.near_duplicates(prints).select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.with_quality(docs, quality_weights(spark, data_dir, docs), "text", "score")
    return scored.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def quality_weights(spark: SparkSession, data_dir: str, docs: DataFrame):
    """Classifier weights from the labels that are not held out."""
    labels = table(spark, data_dir, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    return quality.train(
        docs.select(F.col("doc_id").alias("id"), "text"),
        labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of a copy whose last quarter was replaced.

    The replacement is the start of the next document, so ``near_edited`` and ``near_next``
    show how the fingerprint tells an edited copy from another text.
    """
    docs = table(spark, data_dir, "documents")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def compared(batches):
        for rows in batched(minhash.with_next(batches), 500):
            out = []
            for doc_id, text, following in rows:
                cut = len(text) // 4
                edited = text[: len(text) - cut] + following[:cut]
                own, other, after = (minhash.sketch(t) for t in (text, edited, following))
                sha = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
                prints = minhash.packed(own), minhash.packed(other)
                out.append((doc_id, len(text), sha, *prints, minhash.likeness(own, other), minhash.likeness(own, after)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=[f"c{i}" for i in range(7)])

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return minhash.consecutive(docs, "doc_id", "text", parts).mapInArrow(compared, schema)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's credentials: counts by pattern, and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = credentials.with_secrets(docs, credentials.learn_formats(docs), "text", "spans")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != credentials.LEARNED)
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with its sources mixed in proportion to the square root of their size."""
    return mix_sources(table(spark, data_dir, "documents"))


def mix_sources(docs: DataFrame) -> DataFrame:
    sizes = stored(mixing.source_sizes(docs), "sources")
    return mixing.mix(docs, mixing.tempered_weights(sizes), sizes)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence, its ids as a checksum."""
    return packed_pieces(table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Every piece of ``docs`` with its token ids and its place in a training sequence."""
    tokenizer = Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(docs, tokenizer).withColumnRenamed("id", "doc_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest_neighbours(vectors, vectors.where("id % 100 = 0")).select("query_id", "rank", "vec_id", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text, without menus, adverts and other furniture."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = html.with_main_text(pages, "url", "html", "text")
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability, learned from six sevenths of the documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model.score_texts(docs.withColumn("training", ~held_out), "doc_id", "text", "training")
    scored = scored.withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def word_piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids and the text decoded from them, as checksums."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        stored = file.read()
    encoded = word_pieces.with_decoded_text(word_pieces.with_token_ids(docs, stored), stored)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
