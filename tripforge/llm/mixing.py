"""Mix sources to target weights by Sainte-Lague apportionment of token blocks.

The mix is dealt out in blocks of equal token count. Seats (blocks) go to the
highest quotients votes / (2 k - 1), first among sources, then among the shards of
each source, so every shard gets an integer quota. Inside a shard the documents stand
in a seeded order and whole documents are taken until the quota is filled; a second
pass over the shard serves quotas above its size.

A shard holds a bounded number of tokens, so a source with a third of the corpus is
spread over many tasks. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripforge.llm.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sources: DataFrame, weights: Sequence[float], share: float, most: float
) -> DataFrame:
    """Add ``target``: the tokens that each source gives to the mix.

    ``sources`` has ``source`` and ``source_size``. In code-point order of their
    names (NULL last) sources weigh ``weights``, repeated. They share ``share`` times
    all tokens by weight. No target exceeds ``most`` times its source; what is cut
    off goes to the others by weight. That fixed point is min(most * size, level *
    weight) for one common level. With sources sorted by the level that uses each up,
    it is the highest level left to the rest after the first few are used up. An empty table stays empty.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    full_at = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = full_at.rowsBetween(Window.unboundedPreceding, -1)
    onwards = full_at.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (
        F.col("_budget") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    ) / F.sum("_weight").over(onwards)
    return (
        sources.withColumn(
            "_weight",
            F.element_at(cycle, (F.pmod(F.row_number().over(by_name) - 1, len(weights)) + 1)),
        )
        .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn("_common", F.max("_level").over(everything))
        .withColumn(
            "target",
            F.least(F.col("_limit"), F.col("_common") * F.col("_weight")),
        )
        .select("source", "source_size", "target")
    )


def apportion(
    parties: DataFrame, within: Sequence[str], order: Sequence[str], votes: str, seats: Column
) -> DataFrame:
    """Add ``blocks``: the Sainte-Lague seats of each party among those equal in ``within``.

    With x = seats * votes / all votes and n parties, a party's seats lie within
    share * n / 2 + 1 of x. Only the quotients in that range compete, about 3 n in all.
    Ties go to the first party by ``order``. Parties without votes get none.
    """
    group = Window.partitionBy(*(within or [F.lit(0)]))
    keys = [*within, *order]
    spread = F.col("_share") * F.col("_parties") / 2 + 1
    ranged = (
        parties.withColumn("_seats", seats.cast("long"))
        .withColumn("_all", F.sum(votes).over(group))
        .withColumn("_parties", F.count(F.lit(1)).over(group))
        .withColumn("_share", F.when(F.col("_all") > 0, F.col(votes) / F.col("_all")).otherwise(0.0))
        .withColumn("_sure", F.greatest(
            F.lit(0), F.floor(F.col("_seats") * F.col("_share") - spread)).cast("long"))
        .withColumn("_most", F.ceil(F.col("_seats") * F.col("_share") + spread).cast("long"))
        .withColumn("_left", F.col("_seats") - F.sum("_sure").over(group))
    )
    ranking = Window.partitionBy(*(within or [F.lit(0)])).orderBy(
        F.desc("_quotient"), *[F.col(c).asc_nulls_last() for c in order]
    )
    won = (
        ranged.where(F.col(votes) > 0)
        .withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.col("_most"))))
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") - 1))
        .withColumn("_rank", F.row_number().over(ranking))
        .groupBy(*keys)
        .agg(F.max("_sure").alias("_sure"),
             F.count(F.when(F.col("_rank") <= F.col("_left"), 1)).alias("_won"))
        .select(*[F.col(k).alias(f"_{k}") for k in keys],
                (F.col("_sure") + F.col("_won")).alias("_blocks"))
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (
        parties.join(won, same, "left")
        .withColumn("blocks", F.coalesce("_blocks", F.lit(0)))
        .select(*parties.columns, "blocks")
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2,
    block_tokens: int = 256,
    shard_tokens: int = 500_000,
    seed: int = 17,
) -> DataFrame:
    """How many words of every document a weighted mix takes.

    Returns ``doc_id, source, size, source_size, target, taken`` for each row.
    ``size`` counts words; NULL and blank texts have 0 and give nothing. ``taken`` is
    the size times the passes (0, 1 or 2) that take the document. NULL is a source of
    its own. Rows that repeat a doc_id count one by one. The order depends only on the
    seed, doc_id and size, so reruns agree. Other columns are ignored. Blocks have ``block_tokens``
    words, or fewer where that would be coarse for the smallest target.
    """
    work = Workspace(documents.sparkSession, "mixing")
    sized = work.save(
        documents.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(by_source, weights, share, most)
    sources = Window.partitionBy(F.lit(0))
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(sources)
    block = F.greatest(F.lit(1), F.least(F.lit(block_tokens), F.floor(smallest / 16)))
    quotas = work.save(
        apportion(
            targets.withColumn("_total", F.sum("target").over(sources)).withColumn("block", block),
            [], ["source"], "target", F.round(F.col("_total") / F.col("block")),
        ).drop("_total"),
        "source-blocks",
    ).withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_tokens)))

    own = quotas.select(F.col("source").alias("_name"), "source_size", "target",
                        F.col("blocks").alias("source_blocks"), "block", "shards")
    placed = (
        sized.join(own, F.col("source").eqNullSafe(F.col("_name")), "left")
        .drop("_name")
        .withColumn("_at", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("shard", F.pmod(F.col("_at"), F.col("shards")))
    )
    shards = placed.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.max("source_blocks").alias("source_blocks"), F.max("block").alias("block"))
    shard_quotas = apportion(shards, ["source"], ["shard"], "shard_size", F.col("source_blocks"))
    renamed = shard_quotas.select(
        F.col("source").alias("_name"), F.col("shard").alias("_shard"),
        "shard_size", (F.col("blocks") * F.col("block")).alias("quota"))

    in_order = (
        Window.partitionBy("source", "shard")
        .orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    middle = F.col("_end") - F.col("size") / 2
    passes = (middle < F.col("quota")).cast("long") + (
        F.col("shard_size") + middle < F.col("quota")).cast("long")
    return (
        placed.withColumn("_end", F.sum("size").over(in_order))
        .join(renamed, F.col("source").eqNullSafe(F.col("_name"))
              & (F.col("shard") == F.col("_shard")), "left")
        .withColumn("taken", F.col("size") * passes)
        .select("doc_id", "source", "size", "source_size", "target", "taken")
    )

