"""Join documents whose word shingles overlap, through a token-group matrix.

The join is exact. A document may link only if all but a fifth of its shingles stand in
its partner, and that bounds the work three times:

1. Shingles in a fixed slice of the hash space go to owners, which see what several
   documents share. Most documents share too little of their slice to have any partner.
2. The rest are partitioned into groups of similar documents. Each group has a leader,
   and those linked with it are one part of the group.
3. The matrix holds which shingles stand in any document of a group. Only groups whose
   union covers enough of a document are opened. Their members are compared with all
   documents that ask for them at a time.

Texts with equal shingle sets are one throughout, so copies are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.llm.components import connected_components
from tripforge.llm.workspace import Workspace, send_if_small

WORDS = 5
SLICE = 0.3
BASE = np.uint64(0xD6E8FEB86659FD93)
STATS = "row long, doc_id long, n_shingles long, n_slice long, set1 long, set2 long, text_key long"
COUNTS = "home int, counted binary, in_slice binary, in_all binary"
SKETCH = f"{STATS}, owner int, tokens binary, rows binary, {COUNTS}"
FLUSH = 500_000
NOBODY = 0  # stands for documents that are counted already; their own numbers start at 1
PART = 250_000  # shingles of one side that are compared at a time


def _mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers."""
    values = (values + np.uint64(salt)) ^ ((values + np.uint64(salt)) >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _spare(count):
    """How many of its shingles a document may lack in a partner: the link needs 80 % of the union."""
    return count // 5


class Shingler:
    """Hashes the word shingles of texts."""

    def __init__(self) -> None:
        self.letters = _mix(np.arange(1, 257, dtype=np.uint64))
        self.letters[65:91] = self.letters[97:123]
        self.breaks = np.zeros(256, bool)
        self.breaks[[32, *range(9, 14)]] = True
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        self.powers = np.cumprod(np.full(size, BASE))
        self.inverse = np.cumprod(np.full(size, np.uint64(pow(int(BASE), -1, 1 << 64))))

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes of the runs of five words; of all words, if there are fewer."""
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        inside = np.concatenate([[False], ~self.breaks[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, np.uint64)
        if len(data) > len(self.powers):
            self._grow(2 * len(data))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.letters[data] * self.powers[: len(data)])])
        words = _mix((sums[ends] - sums[starts]) * self.inverse[starts])
        length = min(WORDS, len(words))
        found = np.full(len(words) - length + 1, np.uint64(length))
        for at in range(length):
            found = found * BASE + words[at : at + len(found)]
        return np.unique(_mix(found))


def _sketch(owners: int):
    """Sizes and set hashes of documents, and for each owner the slice of their shingles.

    A short document may have too little in the slice for a bound. It sends all of its
    shingles as well, marked by an odd last bit. Shingles that several documents at hand
    share are counted here, and go to their owner once, for no document in particular. So
    a passage that stands in a third of all documents is no burden to its owner.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, slice_end = Shingler(), np.uint64(int(SLICE * 2**64))
        row = TaskContext.get().partitionId() << 36
        schema = pa.schema([
            (name, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind])
            for name, kind in (field.split() for field in SKETCH.split(", "))])

        def filled(part: pa.RecordBatch) -> pa.RecordBatch:
            """All columns of a sketch, with NULLs where the part has none."""
            return pa.record_batch([
                part[field.name] if field.name in part.schema.names else pa.nulls(part.num_rows, field.type)
                for field in schema], schema=schema)

        def lists(tokens: list[np.ndarray], rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            values, origin = np.concatenate(tokens), np.concatenate(rows)
            order = np.argsort(values)
            values, origin = values[order], origin[order]
            counted, in_slice, in_all = _shared(values, origin)
            yield filled(_packed("home", _home(counted, owners), counted=counted, in_slice=in_slice, in_all=in_all))
            first = np.concatenate([[True], values[1:] != values[:-1]])
            alone = first & np.concatenate([first[1:], [True]])
            values, origin = values[first], np.where(alone, origin, NOBODY)[first]
            yield filled(_packed("owner", _home(values, owners), tokens=values, rows=origin))

        tokens, rows, held = [], [], 0
        for batch in batches:
            stats = []
            for doc_id, key, text in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                row += 1
                found = shingler.shingles(text)
                few = found[found < slice_end] & ~np.uint64(1)
                whole = np.array([np.bitwise_xor.reduce(_mix(found, 7)), np.sum(_mix(found, 9), dtype=np.uint64)])
                stats.append((row, doc_id, len(found), len(few), *whole.view(np.int64).tolist(), key))
                sent = few if len(few) > _spare(len(found)) else np.concatenate([few, found | np.uint64(1)])
                if len(sent):
                    tokens.append(sent)
                    rows.append(np.full(len(sent), row))
                    held += len(sent)
                if held > FLUSH:
                    yield from lists(tokens, rows)
                    tokens, rows, held = [], [], 0
            if stats:
                names = [field.split()[0] for field in STATS.split(", ")]
                yield filled(pa.record_batch([pa.array(c, pa.int64()) for c in zip(*stats, strict=True)], names))
        if tokens:
            yield from lists(tokens, rows)

    return sketch


def _packed(key: str, home: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per home, with the values that go there in binary lists."""
    order = np.argsort(home, kind="stable")
    cuts = np.flatnonzero(np.diff(home[order], prepend=-1))
    lists = [[piece.tobytes() for piece in np.split(c[order], cuts[1:])] if len(cuts) else [] for c in columns.values()]
    return pa.record_batch([pa.array(home[order][cuts], pa.int32()), *[pa.array(one, pa.binary()) for one in lists]], [key, *columns])


def _home(values: np.ndarray, homes: int) -> np.ndarray:
    return (_mix(values.view(np.uint64)) % np.uint64(homes)).astype(np.int32)


def _unpacked(batches: Iterator[pa.RecordBatch], *names: str) -> list[np.ndarray]:
    """The values of binary lists, each column in one array."""
    parts = [[np.empty(0, np.int64)] for _ in names]
    for batch in batches:
        for part, name in zip(parts, names, strict=True):
            part += [np.frombuffer(one, np.int64) for one in batch[name].to_pylist()]
    found = []
    while parts:  # the lists of a column are freed once it is whole
        found.append(np.concatenate(parts.pop(0)))
    return found


def _count_shared(homes: int):
    """For each document how many of its tokens others have too, in the slice and in all.

    The counts go in packed lists to the homes of the documents, which add them up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, origin = _unpacked(batches, "tokens", "rows")
        order = np.argsort(values)
        row, in_slice, in_all = _shared(values[order], origin[order])
        yield _packed("home", _home(row, homes), row=row, in_slice=in_slice, in_all=in_all)

    return count


def _sum_up(*names: str):
    """One row per document with the sums of its counts from all owners."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, *counts = _unpacked(batches, "row", *names)
        found, back = np.unique(rows, return_inverse=True)
        sums = [np.bincount(back, count, len(found)).astype(np.int64) for count in counts]
        yield pa.record_batch([pa.array(column) for column in (found, *sums)], ["row", *names])

    return add


def _shared(values: np.ndarray, origin: np.ndarray) -> tuple[np.ndarray, ...]:
    """Documents with a token that others have too, and the counts of such tokens. Values are sorted."""
    equal, shared = values[1:] == values[:-1], origin != NOBODY
    shared &= np.concatenate([[False], equal])[: len(values)] | np.concatenate([equal, [False]])[: len(values)]
    values, origin = values[shared].view(np.int64), origin[shared]
    found, back = np.unique(origin, return_inverse=True)
    whole = np.bincount(back, values & 1, len(found)).astype(np.int64)
    return found, np.bincount(back, minlength=len(found)) - whole, whole


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All shingles of a text."""
    shingler = Shingler()
    for batch in batches:
        found = [shingler.shingles(text) for text in batch["text"].to_pylist()]
        yield pa.record_batch(
            [batch["row"], pa.array(map(len, found), pa.int64()), pa.array([one.tobytes() for one in found], pa.binary())],
            ["row", "n", "tokens"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that share 80 % of their union."""
    for batch in batches:
        fine = []
        for first, second in zip(batch["tokens_a"].to_pylist(), batch["tokens_b"].to_pylist(), strict=True):
            a, b = np.frombuffer(first, np.uint64), np.frombuffer(second, np.uint64)
            both = np.sort(np.concatenate([a, b]), kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            fine.append(100 * shared >= 80 * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(fine, pa.bool_()))


def _linked(pairs: DataFrame, sets: DataFrame, work: Workspace) -> DataFrame:
    """Those of the pairs ``a, b`` that are linked. Only their own sets are moved."""
    pairs = work.save(pairs, "pairs")
    wanted = work.save(pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct(), "wanted")
    few = sets.select("row", "n", "tokens").join(send_if_small(wanted), "row", "left_semi")
    side = lambda name: few.select(
        F.col("row").alias(name), F.col("n").alias(f"n_{name}"), F.col("tokens").alias(f"tokens_{name}"))
    close = (5 * F.col("n_a") >= 4 * F.col("n_b")) & (5 * F.col("n_b") >= 4 * F.col("n_a"))
    return work.save(
        side("a").join(send_if_small(pairs), "a").join(side("b"), "b").where(close)
        .select("a", "b", "tokens_a", "tokens_b").mapInArrow(_verify, "a long, b long"), "linked")


def _deal_sets(owners: int):
    """Send the shingles of documents, with the document and a number of it, to the shingles' owners."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [np.frombuffer(one, np.int64) for one in part["tokens"].to_pylist()]
                values, sizes = np.concatenate(found), [len(one) for one in found]
                rows, numbers = (np.repeat(part[name].to_numpy(), sizes) for name in ("row", "number"))
                yield _packed("owner", _home(values, owners), tokens=values, rows=rows, numbers=numbers)

    return deal


def _to_owners(sets: DataFrame, number: Column, owners: int) -> DataFrame:
    return (
        sets.select("row", number.cast("long").alias("number"), "tokens")
        .mapInArrow(_deal_sets(owners), "owner int, tokens binary, rows binary, numbers binary")
        .repartition(owners, "owner")
    )


def _by_token(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """Sorted tokens with document and number, the start of each token's run, and the runs' lengths."""
    columns = _unpacked(batches, "tokens", "rows", "numbers")
    order = np.argsort(columns[0])
    tokens, rows, numbers = (column[order] for column in columns)
    starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else np.empty(0, np.int64)
    return tokens, rows, numbers, starts, np.diff([*starts, len(tokens)]) if len(tokens) else starts


def _weigh(homes: int):
    """For each document how many documents hold its tokens, summed."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, rows, _, _, lengths = _by_token(batches)
        found, back = np.unique(rows, return_inverse=True)
        weight = np.bincount(back, np.repeat(lengths, lengths), len(found)).astype(np.int64)
        yield _packed("home", _home(found, homes), row=found, weight=weight)

    return weigh


def _name_heaviest(homes: int):
    """For each document the heaviest holders of its tokens, and of how many tokens each is that."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, rows, weights, starts, lengths = _by_token(batches)
        order = np.lexsort((rows, weights, np.repeat(np.arange(len(starts)), lengths)))
        heaviest = np.repeat(rows[order][starts + lengths - 1], lengths)
        pairs, counts = _count_pairs(rows[order], heaviest, np.ones(len(rows), np.int64))
        yield _packed("home", _home(pairs[0], homes), row=pairs[0], named=pairs[1], count=counts)

    return name


def _count_pairs(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Distinct pairs in order, each with the sum of its counts."""
    order = np.lexsort((second, first))
    first, second, counts = first[order], second[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])[: len(first)])
    return (first[starts], second[starts]), np.add.reduceat(counts, starts) if len(starts) else counts


def _most_named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document the holder that most of its tokens name."""
    (rows, named), counts = _count_pairs(*_unpacked(batches, "row", "named", "count"))
    order = np.lexsort((named, counts, rows))
    rows, named = rows[order], named[order]
    last = np.concatenate([rows[1:] != rows[:-1], [True]])[: len(rows)]
    yield pa.record_batch([pa.array(rows[last]), pa.array(named[last])], ["row", "leader"])


def _shared_by_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that stand in several parts, with each of their documents."""
    tokens, rows, parts, starts, lengths = _by_token(batches)
    if not len(tokens):
        return
    kept = np.repeat(np.minimum.reduceat(parts, starts) != np.maximum.reduceat(parts, starts), lengths)
    tokens, rows = tokens[kept], rows[kept]
    for at in range(0, len(tokens), FLUSH):
        yield pa.record_batch([pa.array(c[at : at + FLUSH]) for c in (tokens, rows)], ["token", "row"])


def _groups(sets: DataFrame, owners: int, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Partition similar documents: links to leaders, and ``row, set, part``.

    A document weighs what the documents that hold its shingles number in all. Each shingle
    names its heaviest holder, and a document follows the one that most of its shingles
    name: of many near copies, the one that the others were changed from. The followers of
    a leader are a group. Documents joined by links to leaders are a part.
    """
    weights = work.save(
        _to_owners(sets, F.lit(0), owners).mapInArrow(_weigh(owners), "home int, row binary, weight binary")
        .repartition(owners, "home").mapInArrow(_sum_up("weight"), "row long, weight long"), "weights")
    leaders = work.save(
        _to_owners(sets.join(send_if_small(weights), "row"), F.col("weight"), owners)
        .mapInArrow(_name_heaviest(owners), "home int, row binary, named binary, count binary")
        .repartition(owners, "home").mapInArrow(_most_named, "row long, leader long"), "leaders")
    links = _linked(leaders.where("row <> leader").select(F.col("row").alias("a"), F.col("leader").alias("b")), sets, work)
    parts = connected_components(links, work)
    return links, work.save(
        leaders.join(parts.withColumnRenamed("node", "row"), "row", "left")
        .select("row", F.col("leader").alias("set"), F.coalesce("component", "row").alias("part")), "groups")


def _size_class(count: Column) -> Column:
    """Documents of a class differ in size by less than a twentieth."""
    return F.floor(F.log(count) / F.log(F.lit(1.05))).cast("int")


def _partners(asking: pa.Table, members: pa.Table) -> pa.Table:
    """For each asking document one link to each larger part of its column that holds a partner."""

    def tokens(table: pa.Table) -> list[np.ndarray]:
        columns = table["column"].to_numpy().view(np.uint64)  # added to hashes, they keep columns apart
        return [np.frombuffer(one, np.uint64) + at for one, at in zip(table["tokens"].to_pylist(), columns, strict=True)]

    links, known = [], tokens(members)
    if known and asking.num_rows:
        lengths = np.array([len(one) for one in known])
        rows, sizes, parts = (members[name].to_numpy() for name in ("row", "size", "part"))
        values, origin = np.concatenate(known), np.repeat(np.arange(len(known)), lengths)
        order = np.argsort(values)
        values, origin = values[order], origin[order]
        for row, size, part, one in zip(*(asking[name].to_pylist() for name in ("row", "size", "part")), tokens(asking), strict=True):
            start, end = np.searchsorted(values, one, "left"), np.searchsorted(values, one, "right")
            count = end - start
            hits = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            found, shared = np.unique(origin[hits], return_counts=True)
            fine = found[100 * shared >= 80 * (len(one) + lengths[found] - shared)]
            fine = fine[(sizes[fine] > size) | ((sizes[fine] == size) & (parts[fine] > part))]
            links += [(row, rows[fine[at]]) for at in np.unique(parts[fine], return_index=True)[1]]
    return pa.table([pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)], ["a", "b"])


def _into_groups(asking: DataFrame, members: DataFrame, sets: DataFrame, work: Workspace) -> DataFrame:
    """Links from asking documents to larger parts in the columns (``set, class``) they ask.

    The documents of a part are connected already, so one link joins a document to all of
    them. Both sides of a column are cut into parts of bounded size, and every part of one meets
    every part of the other, so that sets are moved once for many comparisons.
    """
    column = ["set", "class"]
    parts = lambda side, name: side.groupBy(*column).agg(F.ceil(F.sum("n") / PART).alias(name))
    cuts = work.save(parts(asking, "asking_part").join(parts(members, "member_part"), column), "cuts")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return work.save(
            side.select("row", "n", "size", "part", *column).join(send_if_small(cuts), column)
            .withColumn(own, F.pmod(F.xxhash64("row"), own))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
            .select("row", "n", "size", "part", F.xxhash64(*column, "asking_part", "member_part").alias("column")), own)

    sides = [dealt(asking, "asking_part", "member_part"), dealt(members, "member_part", "asking_part")]
    total = sides[0].union(sides[1]).agg(F.sum("n")).first()[0] or 0
    blocks = [
        sets.select("row", "tokens").join(send_if_small(side), "row")
        .select("row", "size", "part", "column", "tokens", F.pmod("column", F.lit(total // PART + 1)))
        .toDF("row", "size", "part", "column", "tokens", "block").groupBy("block")
        for side in sides
    ]
    return work.save(blocks[0].cogroup(blocks[1]).applyInArrow(_partners, "a long, b long"), "across")


def _across(sets: DataFrame, groups: DataFrame, owners: int, work: Workspace) -> DataFrame:
    """Links between documents of different parts, by the token-group matrix.

    A column of the matrix is the union of a group's documents of similar size. A link
    needs four ninths of both sizes together, so a document may lack only a few shingles
    in the union that holds its partner. Its rarest shingles decide that. As the bound
    holds for either side of a link, documents look for larger parts only.
    """
    shared = work.save(
        _to_owners(sets.join(send_if_small(groups), "row"), F.col("part"), owners)
        .mapInArrow(_shared_by_parts, "token long, row long"), "shared")
    spare = F.floor(F.col("n") / 5)
    sizes = send_if_small(work.save(sets.select("row", "n"), "sizes"))
    hopeful = work.save(shared.groupBy("row").count().join(sizes, "row").where(
        F.col("count") >= F.col("n") - spare).select("row", "n"), "hopeful")
    # A partner is as well covered by other parts, so only hopeful documents stay on either side.
    members = work.save(groups.join(send_if_small(hopeful), "row").select(
        "row", "n", "set", "part", _size_class(F.col("n")).alias("class")), "members")
    counted = work.save(members.groupBy("part").agg(F.count(F.lit(1)).alias("size")), "counted")
    placed = work.save(members.join(send_if_small(counted), "part"), "placed")
    largest = work.save(placed.groupBy("set", "class").agg(F.max(F.struct("size", "part")).alias("largest")), "largest")
    kept = work.save(
        shared.join(send_if_small(work.save(placed.join(send_if_small(largest), ["set", "class"]), "ranked")), "row"), "kept")
    matrix = work.save(kept.select(
        "token", F.col("set").alias("other"), F.col("class").alias("other_class"), "largest").distinct(), "matrix")
    about = ["row", "n", "size", "part"]
    queries = (
        kept.join(matrix.groupBy("token").agg(F.count(F.lit(1)).alias("df")), "token")
        .groupBy(*about).agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("known"))
    )
    least = spare + 1
    missing = F.col("n") - F.size("known")
    rarest = spare + least - missing
    smallest = F.pow(F.lit(1.05), F.col("other_class")) - 0.001
    needed = F.greatest(F.lit(4 / 9) * (F.col("n") + smallest), smallest * 0.8) - 0.001
    asking = work.save(
        queries.where(rarest >= least)
        .select(*about, missing.alias("missing"), rarest.alias("rarest"),
                F.explode(F.slice("known", F.lit(1), rarest.cast("int"))).alias("one"))
        .select(*about, "missing", "rarest", "one.token").join(matrix, "token")
        .where((F.struct("size", "part") < F.col("largest"))
               & F.col("other_class").between(_size_class(0.8 * F.col("n")) - 1, _size_class(1.25 * F.col("n")) + 1))
        .groupBy(*about, "missing", "rarest", "other", "other_class").agg(F.count(F.lit(1)).alias("covered"))
        .where((F.col("covered") >= least)
               & (F.col("rarest") - F.col("covered") + F.col("missing") <= F.col("n") - needed))
        .select(*about, F.col("other").alias("set"), F.col("other_class").alias("class")), "asking")
    return _into_groups(asking, placed, sets, work)


def join_documents(documents: DataFrame) -> DataFrame:
    """Link documents with a shingle similarity of 0.8: ``doc_id, n_shingles, component_id``.

    Words are runs between ASCII white space, with A-Z as a-z. A document's set holds its
    distinct runs of five words, or all its words as one if there are fewer. Documents
    without words link with nothing. ``component_id`` is the smallest doc_id reachable by
    links. Every row gets a result; rows that repeat a doc_id are documents of their own,
    and rows without a doc_id count as largest. Other columns are ignored.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "shingle-join")
    owners = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # an owner holds its share in memory
    sources = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    sketches = work.save(sources.mapInArrow(_sketch(owners), SKETCH), "sketches")
    counted = sketches.where("home is not null").select("home", F.col("counted").alias("row"), "in_slice", "in_all")
    stats = sketches.where("row is not null").select(*[field.split()[0] for field in STATS.split(", ")])
    counts = (
        sketches.where("owner is not null").select("owner", "tokens", "rows").repartition(owners, "owner")
        .mapInArrow(_count_shared(owners), "home int, row binary, in_slice binary, in_all binary")
        .union(counted).repartition(owners, "home").mapInArrow(_sum_up("in_slice", "in_all"), "row long, in_slice long, in_all long")
    )
    spare = F.floor(F.col("n_shingles") / 5)
    likely = F.when(F.col("n_slice") > spare, F.col("in_slice") >= F.col("n_slice") - spare).otherwise(
        (F.col("in_slice") > 0) | (F.col("in_all") >= F.col("n_shingles") - spare))
    same = ["n_shingles", "set1", "set2"]
    candidates = work.save(
        stats.join(counts, "row").where(likely).groupBy(*same).agg(
            F.min_by(F.struct("row", "doc_id", "text_key"), "row").alias("one")), "candidates")
    wanted = work.save(
        candidates.select("one.*").withColumnsRenamed({"doc_id": "id", "text_key": "key"}), "wanted")
    sets = work.save(
        sources.join(
            send_if_small(wanted),
            F.col("text_key").eqNullSafe(F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
        .dropDuplicates(["row"]).select("row", "text")
        .mapInArrow(_sets, "row long, n long, tokens binary"), "sets")
    links, groups = _groups(sets, owners, work)
    across = _across(sets, groups, owners, work)
    parts = connected_components(links.union(across), work)
    classes = work.save(
        candidates.select(*same, F.col("one.row").alias("node")).join(parts, "node", "left")
        .select(*same, F.coalesce("component", "node").alias("part")), "classes")
    placed = work.save(
        stats.drop("text_key", "n_slice").join(classes, same, "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("part")).alias("part")), "placed")
    # Documents without a likely partner stand alone, and need no join.
    smallest = placed.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return placed.where("part is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")).union(
        placed.where("part is not null").join(smallest, "part")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id")))
