"""Deal documents into shards under a byte limit by extendible hashing.

A directory is indexed by the leading bits of each document's hash. A bucket that
exceeds the limit is split on the next bit, the others stay, so that big and small
parts of the corpus end in shards of similar size. Built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.llm.workspace import Workspace

HASH_BITS = 60


def shard_documents(
    documents: DataFrame, max_bytes: int = 64 * 2**20, bits_per_round: int = 10
) -> DataFrame:
    """The shard of every document.

    Returns ``doc_id, n_bytes, shard, shard_bytes``. ``n_bytes`` is the UTF-8 length
    of the text (NULL: 0); ``shard`` is the hash prefix in binary digits, empty when
    everything fits in one shard. Each round counts the bytes of oversized buckets
    ``bits_per_round`` bits deeper and settles those prefixes that fit.

    The hash covers doc_id, text and length, so rows that repeat a doc_id spread out. Rows
    that are equal throughout cannot be told apart by any bit: when such copies exceed
    the limit together, they fill numbered overflow shards (``prefix+1``, ...) in
    turn. A single document above the limit gets a shard of its own that exceeds it.
    """
    work = Workspace(documents.sparkSession, "sharding")
    pending = work.save(
        documents.select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("hash"),
        ),
        "hashed",
    )
    settled, depth = [], 0
    while True:
        deeper = min(depth + bits_per_round, HASH_BITS)
        cell = F.shiftright("hash", HASH_BITS - deeper)
        cells = pending.groupBy(cell.alias("cell")).agg(
            F.sum("n_bytes").alias("cell_bytes"), F.count(F.lit(1)).alias("cell_rows"))
        bucket = Window.partitionBy("level", "prefix")
        fits = (
            cells.withColumn("level", F.explode(F.sequence(F.lit(depth + (depth > 0)), F.lit(deeper))))
            .withColumn("prefix", F.expr(f"shiftright(cell, {deeper} - level)"))
            .withColumn("shard_bytes", F.sum("cell_bytes").over(bucket))
            .withColumn("shard_rows", F.sum("cell_rows").over(bucket))
            .where((F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1))
            .groupBy("cell")
            .agg(F.min(F.struct("level", "prefix", "shard_bytes")).alias("place"))
        )
        placed = work.save(
            pending.withColumn("cell", cell).join(fits, "cell", "left").drop("cell"), f"depth-{deeper}"
        )
        digits = F.lpad(F.conv(F.col("place.prefix").cast("string"), 10, 2),
                        F.col("place.level"), F.lit("0"))
        settled.append(
            placed.where("place is not null").select(
                "doc_id", "n_bytes",
                F.when(F.col("place.level") == 0, F.lit("")).otherwise(digits).alias("shard"),
                F.col("place.shard_bytes").alias("shard_bytes"),
            )
        )
        pending = placed.where("place is null").drop("place")
        if deeper == HASH_BITS or pending.isEmpty():
            break
        depth = deeper
    if not pending.isEmpty():
        settled.append(_overflow(pending, max_bytes))
    return reduce(DataFrame.unionByName, settled)


def _overflow(equal: DataFrame, max_bytes: int) -> DataFrame:
    """Fill numbered shards with rows that share their whole hash; they are equally long."""
    in_turn = Window.partitionBy("hash").orderBy("doc_id")
    each = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.greatest(F.col("n_bytes"), F.lit(1))))
    digits = F.lpad(F.conv(F.col("hash").cast("string"), 10, 2), HASH_BITS, "0")
    numbered = equal.withColumn("part", F.floor((F.row_number().over(in_turn) - 1) / each))
    return numbered.select(
        "doc_id", "n_bytes",
        F.concat(digits, F.when(F.col("part") > 0, F.concat(F.lit("+"), F.col("part").cast("string")))
                 .otherwise("")).alias("shard"),
        F.sum("n_bytes").over(Window.partitionBy("hash", "part")).alias("shard_bytes"),
    )
