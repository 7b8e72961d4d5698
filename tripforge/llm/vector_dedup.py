"""Link near-equal embeddings through a neighbour graph built by NN-descent.

1. Equal vectors collapse into one with a count.
2. Random hyperplanes cut the space into small blocks, several times over; each vector
   gets its nearest neighbours within its blocks.
3. Rounds of NN-descent compare the neighbours of each vector with one another, as
   neighbours of neighbours are likely neighbours, until lists hardly change.
4. Edges at or above the threshold form components. A full list whose entries all reach
   the threshold may miss links, so such vectors get new lists of their nearest neighbours
   in other components, until no list is full of links.
5. An audit compares a fixed number of vectors from small components, and of others from
   large ones, with all vectors. While either kind misses too many of its links, further
   random cuts are searched for links between components.
6. Links are counted within whole components, compared block by block.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.components import connected_components
from tripforge.llm.workspace import Workspace

log = logging.getLogger(__name__)
EDGES = "a long, b long, cosine double"


def _unit(vectors: pa.Array | list) -> np.ndarray:
    """Vectors of length 1 in double precision."""
    values = vectors.to_pylist() if isinstance(vectors, pa.Array | pa.ChunkedArray) else vectors
    table = np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)
    table = table / np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _edges(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(cosine, pa.float64())],
                           ["a", "b", "cosine"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Embeddings as bytes of doubles, which tasks read without a loop."""
    for batch in batches:
        packed = [np.asarray(one, np.float64).tobytes() for one in batch["embedding"].to_pylist()]
        yield pa.record_batch([batch["id"], batch["copies"], pa.array(packed, pa.binary())], ["id", "copies", "vector"])


def _cut(seed: int, cuts: int, bits: int):
    """The block of each vector under several sets of random hyperplanes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = None
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(batch["vector"])
            if planes is None:
                planes = np.random.default_rng(seed).normal(size=(unit.shape[1], cuts * bits))
            sides = (unit @ planes > 0).reshape(len(unit), cuts, bits)
            blocks = sides @ (1 << np.arange(bits, dtype=np.int64))
            for number in range(cuts):
                yield pa.record_batch(
                    [pa.array(np.full(len(unit), seed * cuts + number, np.int32)), pa.array(blocks[:, number]),
                     batch["id"], batch["component"], batch["vector"]],
                    ["cut", "block", "id", "component", "vector"])

    return cut


def _nearest(size: int):
    """Nearest neighbours of each vector among those of its group that are in other components."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in (row for batch in batches for row in batch["members"].to_pylist()):
            ids = np.array([one["id"] for one in members])
            component = np.array([one["component"] for one in members])
            if (component == component[0]).all():
                continue
            unit = _unit([one["vector"] for one in members])
            few = min(size, len(ids) - 1)
            for start in range(0, len(ids), 1024):
                cosine = unit[start : start + 1024] @ unit.T
                cosine[component[start : start + 1024, None] == component] = -2
                best = np.argpartition(-cosine, few - 1, axis=1)[:, :few]
                value = np.take_along_axis(cosine, best, 1)
                row, column = np.nonzero(value > -2)
                yield _edges(ids[start + row], ids[best[row, column]], value[row, column])

    return nearest


def _improve(size: int):
    """Pairs among the neighbours of one vector that beat the worst entry of a list."""

    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for members in batch["members"].to_pylist():
                ids = np.array([one["id"] for one in members])
                component = np.array([one["component"] for one in members])
                if (component == component[0]).all():
                    continue
                worst = np.array([one["worst"] for one in members])
                unit = _unit([one["vector"] for one in members])
                cosine = unit @ unit.T
                cosine[component[:, None] == component] = -2
                few = min(size, len(ids) - 1)
                best = np.argpartition(-cosine, few - 1, axis=1)[:, :few]
                value = np.take_along_axis(cosine, best, 1)
                row, column = np.nonzero(value > worst[:, None] + 1e-12)
                found.append((ids[row], ids[best[row, column]], value[row, column]))
            if found:
                yield _edges(*[np.concatenate(part) for part in zip(*found, strict=True)])

    return improve


def _lists(edges: DataFrame, size: int) -> DataFrame:
    """The ``size`` nearest of each vector: ``a, near`` with the nearest first."""
    return edges.groupBy("a").agg(
        F.slice(F.sort_array(F.collect_set(F.struct("cosine", "b")), asc=False), 1, size).alias("near"))


def neighbour_graph(
    vectors: DataFrame, work: Workspace, count: int, size: int, cuts: int, seed: int, paths: DataFrame | None = None
) -> DataFrame:
    """Neighbour lists ``a, near`` of ``id, component, vector``, refined until under 1 % of the entries change.

    Lists hold neighbours in other components only. ``paths`` are known pairs ``a, b`` of
    near vectors in any component, over which the search also spreads.
    """
    bits = max(1, math.ceil(math.log2(max(count, 2) / 500)))
    blocks = work.save(vectors.select("id", "component", "vector").mapInArrow(
        _cut(seed, cuts, bits), "cut int, block long, id long, component long, vector binary"), "blocks")
    crowd = work.save(blocks.groupBy("cut", "block").count().where("count > 2000"), "crowded-blocks")
    part = F.pmod(F.xxhash64("id", "cut"), F.coalesce(F.ceil(F.col("count") / 1000), F.lit(1)))
    graph = work.save(_lists(
        blocks.join(crowd, ["cut", "block"], "left")
        .groupBy("cut", "block", part.alias("part"))
        .agg(F.collect_list(F.struct("id", "component", "vector")).alias("members"))
        .select("members").mapInArrow(_nearest(size), EDGES), size), "graph")
    while True:
        known = graph.select("a", F.explode("near").alias("near")).select("a", "near.b", "near.cosine")
        worst = graph.select(F.col("a").alias("id"),
                             F.when(F.size("near") < size, -1.0).otherwise(F.element_at("near", -1)["cosine"]).alias("worst"))
        pairs = known.select("a", "b") if paths is None else known.select("a", "b").union(paths)
        around = pairs.union(pairs.select("b", "a")).distinct()
        hubs = around.groupBy("a").count().where("count > 100")
        found = work.save(
            around.join(hubs, "a", "left")
            .withColumn("part", F.pmod(F.xxhash64("b"), F.coalesce(F.ceil(F.col("count") / 50), F.lit(1))))
            .join(vectors.join(worst, "id", "left").select(
                F.col("id").alias("b"), "component", "vector", F.coalesce("worst", F.lit(-1.0)).alias("worst")), "b")
            .groupBy("a", "part")
            .agg(F.collect_list(F.struct(F.col("b").alias("id"), "component", "worst", "vector")).alias("members"))
            .select("members").mapInArrow(_improve(size), EDGES)
            .distinct().join(known.select("a", "b"), ["a", "b"], "left_anti"),
            "closer")
        changes = found.count()
        if changes:
            graph = work.save(_lists(known.unionByName(found), size), "graph")
        log.info("%d closer neighbours for %d vectors", changes, count)
        if changes <= 0.01 * size * count:
            return graph


def _compare_blocks(threshold: float):
    """Links of each vector in the first block with the second, as sums and not as pairs."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            first = [one for one in row["members"] if one["own"]]
            other = row["members"] if row["same"] else [one for one in row["members"] if not one["own"]]
            if not first or not other:
                continue
            right, copies = _unit([one["vector"] for one in other]), np.array([one["copies"] for one in other])
            linked = (_unit([one["vector"] for one in first]) @ right.T >= threshold) @ copies
            ids = np.array([one["id"] for one in first])
            if row["same"]:
                linked = linked - np.array([one["copies"] for one in first])
            yield pa.record_batch([pa.array(ids), pa.array(linked.astype(np.int64))], ["id", "links"])

    return compare


def _links_in_components(members: DataFrame, threshold: float, block: int = 1000) -> DataFrame:
    """Links of every vector in ``component, size, id, copies, vector`` to its whole component."""
    blocks = F.ceil(F.col("size") / block)
    own = F.pmod(F.xxhash64("id"), blocks)
    placed = members.withColumn("blocks", blocks).withColumn("mine", own)
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    kept = ["component", "id", "copies", "vector"]
    as_first = placed.withColumn("other", every).select(*kept, "mine", "other", F.lit(True).alias("own"))
    as_other = placed.withColumn("first", every).where("first <> mine").select(
        *kept, F.col("first").alias("mine"), F.col("mine").alias("other"), F.lit(False).alias("own"))
    return (
        as_first.unionByName(as_other).groupBy("component", "mine", "other")
        .agg(F.collect_list(F.struct("id", "copies", "vector", "own")).alias("members"))
        .select("members", (F.col("mine") == F.col("other")).alias("same"))
        .mapInArrow(_compare_blocks(threshold), "id long, links long")
        .groupBy("id").agg(F.sum("links").alias("links"))
    )


def _recall(placed: DataFrame, threshold: float, audited: int, large: int) -> tuple[float, float]:
    """The mean share of a vector's links that stay in its component, in small and in large components.

    Large ones have more than ``large`` vectors. Up to ``audited`` vectors of each kind are
    compared with all others; those without links do not count.
    """
    crowds = placed.groupBy("component").count().where(F.col("count") > large).select("component")
    kinds = [placed.join(crowds, "component", how).orderBy(F.xxhash64("id"), "id").limit(audited)
             .select("id", "component", "vector").toArrow() for how in ("left_anti", "left_semi")]
    sample = pa.concat_tables(kinds)
    if not sample.num_rows:
        return 1.0, 1.0
    ids, component, unit = sample["id"].to_numpy(), sample["component"].to_numpy(), _unit(sample["vector"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, found = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        for batch in batches:
            if batch.num_rows:
                # Links that rounding could undo are no evidence of a miss.
                linked = _unit(batch["vector"]) @ unit.T >= threshold + 1e-9
                linked &= batch["id"].to_numpy()[:, None] != ids
                links += linked.sum(axis=0)
                found += (linked & (batch["component"].to_numpy()[:, None] == component)).sum(axis=0)
        yield pa.record_batch([pa.array(np.arange(len(ids))), pa.array(links), pa.array(found)], ["at", "links", "found"])

    sums = placed.select("id", "component", "vector").mapInArrow(scan, "at long, links long, found long").groupBy("at").agg(
        F.sum("links").alias("links"), F.sum("found").alias("found")).where("links > 0").toArrow()
    share, small = sums["found"].to_numpy() / sums["links"].to_numpy(), sums["at"].to_numpy() < kinds[0].num_rows
    return tuple(float(share[kind].mean()) if kind.any() else 1.0 for kind in (small, ~small))


def link_vectors(
    embeddings: DataFrame, threshold: float = 0.9, list_size: int = 8, cuts: int = 6,
    audited: int = 500, least_recall: float = 0.98,
) -> DataFrame:
    """Near-equal vectors of ``vec_id, embedding``: ``vec_id, n_links, component_id, kept``.

    Two vectors are linked at a cosine of ``threshold`` or more. ``n_links`` counts the
    vectors linked directly, ``component_id`` is the smallest vec_id reachable by links,
    and the vector with that id is kept. Vectors that are NULL, zero, hold a NULL or
    non-finite component, or have another length than most, link with nothing. Rows that
    repeat a vec_id count one by one. Links between different vectors are found with
    high but not certain recall; found ones are exact. Other columns are ignored.
    """
    work = Workspace(embeddings.sparkSession, "vector-dedup")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select(
        "vec_id", "embedding", F.xxhash64("embedding").alias("key1"),
        F.xxhash64(F.lit(1), "embedding").alias("key2"), F.coalesce(usable, F.lit(False)).alias("usable"))
    length = rows.where("usable").groupBy(F.size("embedding").alias("length")).count().orderBy(
        F.desc("count"), "length").first()
    rows = rows.withColumn("usable", F.col("usable") & (F.size("embedding") == (length[0] if length else 0)))
    distinct = work.save(
        rows.where("usable").groupBy("key1", "key2").agg(
            F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")),
        "distinct")
    vectors = work.save(distinct.select("id", "copies", "embedding").mapInArrow(
        _pack, "id long, copies long, vector binary"), "vectors")
    placed, links, paths, searches = vectors.withColumn("component", F.col("id")), None, None, 0
    while True:
        searched = placed
        while size := searched.count():
            graph = neighbour_graph(searched, work, size, list_size, cuts, searches, paths)
            searches += 1
            near = graph.select("a", F.explode("near").alias("near")).select("a", "near.b", "near.cosine")
            paths = near.select("a", "b") if paths is None else paths
            found = near.where(F.col("cosine") >= threshold).select("a", "b")
            links = work.save(found if links is None else links.union(found), "links")
            labels = work.save(connected_components(links, work), "components")
            placed = work.save(vectors.join(labels, F.col("id") == F.col("node"), "left").select(
                "id", "copies", "vector", F.coalesce("component", "id").alias("component")), "placed")
            full = graph.where((F.size("near") >= list_size) & (F.element_at("near", -1)["cosine"] >= threshold))
            searched = work.save(placed.join(full.select(F.col("a").alias("id")), "id", "left_semi"), "full-lists")
        recall = _recall(placed, threshold, audited, list_size)
        log.info("recall %.3f in small and %.3f in large components after %d searches", *recall, searches)
        if min(recall) >= least_recall:
            break
    sizes = placed.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    linked = work.save(
        placed.select("id", "component")
        .join(_links_in_components(placed.join(sizes, "component"), threshold), "id", "left")
        .select("id", "component", F.col("links").alias("others")), "linked")
    groups = work.save(distinct.select("key1", "key2", "id", "copies").join(linked, "id", "left"), "groups")
    found = F.col("usable") & F.col("id").isNotNull()
    return (
        rows.drop("embedding").join(groups, ["key1", "key2"], "left")
        .select(
            "vec_id",
            F.when(found, F.coalesce("others", F.lit(0)) + F.col("copies") - 1).otherwise(0).cast("long").alias("n_links"),
            F.when(found, F.coalesce("component", "id")).otherwise(F.col("vec_id")).alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
