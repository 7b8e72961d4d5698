"""The corpus operations applied to the tables of a dataset folder.

Each function takes (spark, data_dir) and returns one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.clustering import cluster_vectors
from tripforge.llm.exact_dedup import exact_duplicates
from tripforge.llm.language_id import fit_language_model, identify_language
from tripforge.llm.licenses import scan_licenses
from tripforge.llm.mixing import mix_sources
from tripforge.llm.page_text import extract_text
from tripforge.llm.sentencepieces import PieceModel, decode_ids, encode_text
from tripforge.llm.sharding import shard_documents
from tripforge.llm.shingle_join import join_documents
from tripforge.llm.toxicity import fit_toxicity_model, score_toxicity
from tripforge.llm.vector_dedup import link_vectors
from tripforge.llm.web_archive import archive_pages


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document by a mix of all sources at weights 3, 1, 2."""
    return mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with shards of at most 64 MiB of text."""
    return shard_documents(_table(spark, data_dir, "documents"))


def scanned_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document.

    ``score`` is the highest confidence among the findings, 0 without any.
    """
    found = scan_licenses(_table(spark, data_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "detections.label")).alias("labels"),
        F.coalesce(
            F.array_max(F.concat("phrases.confidence", "detections.confidence")), F.lit(0.0)
        ).alias("score"),
    )


def distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and the one that stays."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The WARC record of every page, read back from the archives."""
    return archive_pages(_table(spark, data_dir, "pages"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a labelled document is kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    documents = _table(spark, data_dir, "documents")
    model = fit_language_model(documents.where(~held_out() & F.col("doc_id").isNotNull()))
    return documents.select(
        "doc_id", held_out().alias("held_out"), identify_language(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def piece_model(path: str | None = None) -> PieceModel:
    """The SentencePiece model at a path, by default the one in the folder TOKENIZER_DIR."""
    return PieceModel.load(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    model = piece_model()
    encoded = _table(spark, data_dir, "documents").select(
        "doc_id", "text", encode_text(F.col("text"), model).alias("piece_ids"))
    return encoded.select(
        "doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"),
        F.col("text").eqNullSafe(decode_ids(F.col("piece_ids"), model)).alias("restored"))


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_table(spark, data_dir, "pages"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every embedding at a cosine of 0.9, and the one of each component that stays."""
    return link_vectors(_table(spark, data_dir, "embeddings"))


def joined_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-equal documents that every document belongs to."""
    return join_documents(_table(spark, data_dir, "documents"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every usable embedding among eight, with sums over its cluster and over all."""
    members, centroids = cluster_vectors(_table(spark, data_dir, "embeddings"))
    spread = centroids.select(
        "cluster", F.col("inertia").alias("cluster_inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    total = centroids.agg(F.sum("inertia").alias("inertia"))
    few = F.broadcast(spread.join(total, F.lit(True)))  # a row per cluster
    return members.join(few, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def toxicity_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a labelled document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of four fifths of them."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = fit_toxicity_model(documents, labels.where(~toxicity_held_out()))
    return documents.select(
        "doc_id", toxicity_held_out().alias("held_out"), score_toxicity(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
             "found.evidence")
