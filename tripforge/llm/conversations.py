"""Repair the turns of conversations with as few edits as possible.

A whole conversation is empty, or one or more pairs of a user's and an assistant's turn,
with or without a system turn before them. Turns can be kept (K), given another role (R) or
deleted (D), and empty turns inserted (I). The cheapest list of edits is found by a Viterbi
search over what may come next. Its survivors, the best lists for each such state, are the
leaves of a tree of back pointers. Nodes that no survivor builds on are dropped, and as soon
as all survivors share an ancestor, the edits up to it are final and leave the tree. So a
conversation passes through in one go, and only turns whose edit is still open are held.

Of equally cheap lists, the first in the order of its letters wins. Two survivors differ
somewhere before the present turn, so their order, once found, also holds for whatever
follows; it is kept as a rank and stands for comparing the whole open lists again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = " \t\n\v\f\r"
RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3

# What the turns so far allow next: nothing yet, after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
        (ASSISTANT, "u"): USER}
ADDED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
COMPLETE = (START, ASSISTANT)
#: HEADSTART[q][p]: a survivor in p that costs this much more than one in q cannot win any more,
#: as whatever follows p can follow q with edits of at most this cost.
HEADSTART = {
    START: {START: 0, SYSTEM: 0, USER: 3, ASSISTANT: 0},
    SYSTEM: {START: 6, SYSTEM: 0, USER: 3, ASSISTANT: 6},
    USER: {START: 7, SYSTEM: 3, USER: 0, ASSISTANT: 3},
    ASSISTANT: {START: 4, SYSTEM: 0, USER: 3, ASSISTANT: 0},
}


def _insertions(state: int) -> list[tuple[int, list[str]]]:
    """States that inserting no, one or two turns leads to, with the initials inserted."""
    found, initials = [(state, [])], []
    for _ in range(2):
        initials = [*initials, ADDED[state]]
        state = NEXT[state, ADDED[state]]
        if all(state != known for known, _ in found):
            found.append((state, initials))
    return found


INSERTIONS = [_insertions(state) for state in range(4)]


class _Node:
    """One edit, or a run of deletions, in the tree of open edits."""

    __slots__ = ("above", "below", "edit", "count", "role", "text")

    def __init__(self, above, edit="", role=None, text=None):
        self.above, self.below, self.edit, self.count, self.role, self.text = above, [], edit, 1, role, text
        if above is not None:
            above.below.append(self)


class RepairSearch:
    """The cheapest repair of one conversation whose turns are added in order.

    ``emit(edit, count, role, text)`` gets every final edit, in order. ``count`` exceeds 1 only
    for runs of deletions, which have neither role nor text.
    """

    def __init__(self, emit: Callable[[str, int, str | None, str | None], None]):
        self.emit, self.root = emit, _Node(None)
        self.survivors = {START: (0, 0, self.root)}  # state: cost, rank, leaf

    def delete(self) -> None:
        """Add a turn that has to go."""
        for state, (cost, rank, leaf) in self.survivors.items():
            if leaf.edit == "D":
                leaf.count += 1
            else:
                leaf = _Node(leaf, "D")
            self.survivors[state] = (cost + DELETE, rank, leaf)
        self._settle()

    def add(self, role: str, text: str, unfinished: bool) -> None:
        """Add a turn that may stay."""
        initial, extra, best = role[:1], UNFINISHED if unfinished else 0, {}

        def offer(state, cost, rank, edits, leaf, inserted, new_role):
            if state not in best or (cost, rank, edits) < best[state][:3]:
                best[state] = (cost, rank, edits, leaf, inserted, new_role)

        for state, (cost, rank, leaf) in self.survivors.items():
            offer(state, cost + DELETE, rank, "D", leaf, [], None)
            for reached, inserted in INSERTIONS[state]:
                so_far, edits = cost + INSERT * len(inserted) + extra, "I" * len(inserted)
                if (reached, initial) in NEXT:
                    offer(NEXT[reached, initial], so_far, rank, edits + "K", leaf, inserted, role)
                given = ADDED[reached]
                offer(NEXT[reached, given], so_far + RELABEL, rank, edits + "R", leaf, inserted, ROLES[given])
        kept = {
            state: found for state, found in best.items()
            if all(found[0] <= other[0] + HEADSTART[rival][state] for rival, other in best.items())
        }
        old = [leaf for _, _, leaf in self.survivors.values()]
        self.survivors = {}
        for rank, state in enumerate(sorted(kept, key=lambda state: kept[state][1:3])):
            cost, _, edits, leaf, inserted, new_role = kept[state]
            for given in inserted:
                leaf = _Node(leaf, "I", ROLES[given], "")
            leaf = _Node(leaf, edits[-1], new_role, text if new_role is not None else None)
            self.survivors[state] = (cost, rank, leaf)
        for leaf in old:
            while not leaf.below and leaf.above is not None:
                leaf.above.below.remove(leaf)
                leaf = leaf.above
        self._settle()

    def _settle(self) -> None:
        """Emit the edits that all survivors share."""
        while len(self.root.below) == 1 and self.root.below[0].below:
            self.root = self.root.below[0]
            self.root.above = None
            self.emit(self.root.edit, self.root.count, self.root.role, self.root.text)

    def finish(self) -> int:
        """Emit what is still open of the cheapest whole repair; returns its cost."""
        ends = []
        for state, (cost, rank, leaf) in self.survivors.items():
            for reached, inserted in INSERTIONS[state]:
                if reached in COMPLETE:
                    ends.append((cost + INSERT * len(inserted), rank, len(inserted), leaf, inserted))
        cost, _, _, leaf, inserted = min(ends, key=lambda end: end[:3])
        path = []
        while leaf is not self.root:
            path.append(leaf)
            leaf = leaf.above
        for node in reversed(path):
            self.emit(node.edit, node.count, node.role, node.text)
        for given in inserted:
            self.emit("I", 1, ROLES[given], "")
        return cost


class _Conversation:
    """Counts faults of one conversation's turns, in order, and passes them to the search."""

    def __init__(self, conv_id, emit):
        self.conv_id, self.search, self.last = conv_id, RepairSearch(emit), None
        self.first_turn = self.last_turn = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn, role, text, seen) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        if self.last is not None and self.last[1][:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        written = text.rstrip(BLANK)
        if not written:
            self.blank += 1
            self.search.delete()
        elif seen or self.last == (turn, role, text):
            self.duplicate += 1
            self.search.delete()
        else:
            unfinished = written[-1] not in ".!?"
            self.truncated += unfinished
            self.search.add(role, text, unfinished)
        self.last = (turn, role, text)

    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns of each conversation together and in order; ``seen`` marks repeats of an earlier turn.

    Repeats are found by a grouping of checksums, so no task has to remember all texts.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("place", F.coalesce("turn", F.lit(-(1 << 63)))).withColumn("content", F.sha2("text", 256))
    same = ["conv_id", "role", "content"]
    repeated = (
        rows.groupBy(*same).agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .where(F.col("last") > F.col("first")).select(*[F.col(name).alias(f"_{name}") for name in same], "first")
    )
    matches = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in same]
    return (
        rows.join(repeated, matches, "left")
        .select("conv_id", "turn", "role", "text",
                F.coalesce(F.col("place") > F.col("first"), F.lit(False)).alias("seen"))
        .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    )


def _walk(batches: Iterator[pa.RecordBatch], emitter: Callable) -> Iterator[_Conversation | None]:
    """Each conversation once all its turns are in, and None after every batch."""
    current = None
    for batch in batches:
        for conv_id, *turn in zip(*[column.to_pylist() for column in batch.columns]):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current
                current = _Conversation(conv_id, emitter(conv_id))
            current.add(*turn)
        yield None
    if current is not None:
        yield current


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: ``conv_id, position, edit, role, text``.

    Takes ``conv_id, turn, role, text``, as :func:`audit_conversations` does. ``position``
    counts from 0, and ``edit`` is K, R or I.
    """

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, position = [], 0

        def emitter(conv_id):
            nonlocal position
            position = 0

            def emit(edit, count, role, text):
                nonlocal position
                if edit != "D":
                    ready.append((conv_id, position, edit, role, text))
                    position += 1

            return emit

        names = ["conv_id", "position", "edit", "role", "text"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        for conversation in _walk(batches, emitter):
            if conversation is not None:
                conversation.search.finish()
            elif ready:
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*ready), kinds)], names)
                ready.clear()
        if ready:
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*ready), kinds)], names)

    return _in_order(turns.withColumn("conv_id", F.col("conv_id").cast("long"))).mapInArrow(
        repaired, "conv_id long, position long, edit string, role string, text string")


AUDIT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
         "audit string, repaired_sha256 string")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a checksum of the result.

    Takes ``conv_id, turn, role, text`` and orders by turn (NULL first), role and text. NULL
    roles and texts count as empty. Other columns are ignored; an empty table gives no rows.

    * ``gaps``: turn numbers missing between the smallest and the largest.
    * ``blank``, ``duplicate`` (role and text seen earlier), ``truncated`` (no ``.``, ``!`` or
      ``?`` at the end): turns by their first fault. The first two kinds have to go.
    * ``illegal``: neighbours that do not follow each other in a whole conversation.
    * ``cost`` and ``audit``: the cheapest edits as letters; see the module's description.
      Deleting costs 4; inserting, another role and keeping a truncated turn cost 3 each.
    * ``repaired_sha256``: of the lines ``role:text`` of the repaired conversation.
    """

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, digest, edits, lines = [], hashlib.sha256(), [], 0

        def emitter(conv_id):
            nonlocal digest, edits, lines
            digest, edits, lines = hashlib.sha256(), [], 0

            def emit(edit, count, role, text):
                nonlocal lines
                edits.append(edit * count)
                if edit != "D":
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
                    lines += 1

            return emit

        fields = [field.split() for field in AUDIT.split(", ")]
        kinds = {"long": pa.int64(), "string": pa.string()}

        def table() -> pa.RecordBatch:
            made = pa.record_batch(
                [pa.array(column, kinds[kind]) for column, (_, kind) in zip(zip(*ready), fields)],
                [name for name, _ in fields])
            ready.clear()
            return made

        for found in _walk(batches, emitter):
            if found is not None:
                cost = found.search.finish()
                ready.append((found.conv_id, found.gaps(), found.blank, found.duplicate, found.truncated,
                              found.illegal, cost, "".join(edits), digest.hexdigest()))
            elif ready:
                yield table()
        if ready:
            yield table()

    return _in_order(turns.withColumn("conv_id", F.col("conv_id").cast("long"))).mapInArrow(audited, AUDIT)
