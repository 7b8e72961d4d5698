"""From raw documents to encoded training text, in five stored stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last keep
the columns of ``documents``, further ones included. NULL texts have no language and go in
the first stage; later stages treat them as empty. An empty table stays empty. :func:`run`
stores each stage's result and reads it back as the next one's input, so that a lost executor
repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.exact_dedup import exact_duplicates
from tripforge.llm.jobs import piece_model
from tripforge.llm.language_id import NO_LANGUAGE, fit_language_model, identify_language
from tripforge.llm.mixing import mix_sources
from tripforge.llm.sentencepieces import encode_text
from tripforge.llm.shingle_join import join_documents
from tripforge.llm.workspace import Workspace


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_own_ids(stage: Stage) -> Stage:
    """A stage that decides by doc_id, made safe for rows that share one or have none.

    If there are such rows, all rows are numbered and stored, and the stage decides by these
    numbers. Every row is then judged by its own text.
    """

    @wraps(stage)
    def safe(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        shared = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
        if shared.isEmpty():
            return stage(spark, docs, data_dir)
        numbered = Workspace(spark, "own-ids").save(
            docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", "source", F.struct("*").alias("row")),
            "numbered")
        return stage(spark, numbered, data_dir).select("row.*")

    return safe


def _without(docs: DataFrame, dropped: DataFrame, purpose: str) -> DataFrame:
    """Documents whose doc_id is not among the dropped ones."""
    gone = Workspace(docs.sparkSession, purpose).save(dropped.select(F.col("doc_id").alias("gone")), "dropped")
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language; those without text or letters go.

    Without any labelled document no language is known, and every text with a letter stays.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    return docs.where(identify_language(F.col("text"), model)["lang"] != NO_LANGUAGE)


@with_own_ids
def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts: that with the largest doc_id."""
    return _without(docs, exact_duplicates(docs).where("not kept"), "drop-copies")


@with_own_ids
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-equal texts: that with the smallest doc_id."""
    return _without(docs, join_documents(docs).where("doc_id <> component_id"), "drop-near-copies")


@with_own_ids
def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them: 0 to 2 times."""
    passes = (
        mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("taken_id"))
        .agg(F.max(F.expr("taken div size")).alias("passes"))
    )
    number = "pass"
    while number in map(str.lower, docs.columns):
        number += "_"
    return (
        docs.join(passes, docs["doc_id"] == passes["taken_id"])
        .select(*[docs[name] for name in docs.columns],
                F.explode(F.sequence(F.lit(1), passes["passes"])).alias(number))
        .drop(number)
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the piece ids of their text."""
    return docs.withColumn("piece_ids", encode_text(F.col("text"), piece_model()))


STAGES = [
    ("language_id", keep_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a dataset folder."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = work.save(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
