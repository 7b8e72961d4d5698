"""Conversation repair against all possible edits. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from tripforge.llm.conversations import RepairSearch, audit_conversations, repair_conversations

WHOLE = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def searched(turns):
    """Cost, edits and repaired roles that the search finds for (initial, must go, unfinished) turns."""
    edits, roles = [], []

    def emit(edit, count, role, text):
        edits.append(edit * count)
        if edit != "D":
            roles.append(role[0])

    search = RepairSearch(emit)
    for initial, must_go, unfinished in turns:
        search.delete() if must_go else search.add(initial, "text", unfinished)
    cost = search.finish()
    return cost, "".join(edits), "".join(roles)


def every_repair(turns):
    """All edits of a short conversation that make it whole, with at most two insertions per place."""
    inserted = ["", "u", "a", "ua", "au"]
    fates = [
        [("D", 4, "")] if must_go else
        [("D", 4, ""), ("K", 3 * unfinished, initial), ("R", 3 + 3 * unfinished, "u"), ("R", 3 + 3 * unfinished, "a")]
        for initial, must_go, unfinished in turns
    ]
    for chosen in itertools.product(*fates):
        for added in itertools.product(inserted, repeat=len(turns) + 1):
            roles = added[0] + "".join(fate[2] + more for fate, more in zip(chosen, added[1:]))
            if WHOLE.fullmatch(roles):
                edits = "I" * len(added[0]) + "".join(
                    fate[0] + "I" * len(more) for fate, more in zip(chosen, added[1:]))
                yield sum(fate[1] for fate in chosen) + 3 * edits.count("I"), edits, roles


def cheapest_from_the_end(turns):
    """The same for long conversations: the best edits of every rest, for every state."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    worst = (10**9, "")

    def with_insertions(best):
        for _ in range(3):
            for state in "", "s", "u", "a":
                for given in "ua":
                    if (state, given) in after:
                        cost, edits = best[after[state, given]]
                        best[state] = min(best[state], (cost + 3, "I" + edits))
        return best

    best = with_insertions({"": (0, ""), "a": (0, ""), "s": worst, "u": worst})
    for initial, must_go, unfinished in reversed(turns):
        earlier = {}
        for state in best:
            options = [(best[state][0] + 4, "D" + best[state][1])]
            for edit, extra, given in [("K", 0, initial), ("R", 3, "u"), ("R", 3, "a")]:
                if not must_go and (state, given) in after:
                    cost, edits = best[after[state, given]]
                    options.append((cost + extra + 3 * unfinished, edit + edits))
            earlier[state] = min(options)
        best = with_insertions(earlier)
    return best[""]


def invented(random_turns, length):
    return [(random_turns.choice("suuaaax"), random_turns.random() < 0.15, random_turns.random() < 0.2)
            for _ in range(length)]


def test_short_conversations_against_all_edits():
    chance = random.Random(5)
    for length in (0, 1, 2, 2, 3, 3, 3, 3, 3, 3, 3, 3):
        turns = invented(chance, length)
        assert searched(turns) == min(every_repair(turns)), turns


def test_long_conversations_against_the_best_rests():
    chance = random.Random(6)
    for _ in range(400):
        turns = invented(chance, chance.randrange(60))
        assert searched(turns)[:2] == cheapest_from_the_end(turns), turns


def test_runs_of_one_role_or_of_deletions():
    for turns in ([("u", False, False)] * 31, [("a", False, True)] * 30, [("u", True, False)] * 40,
                  [("s", False, False)] * 9, [("u", False, False)] + [("u", True, False)] * 50):
        assert searched(turns)[:2] == cheapest_from_the_end(turns)


def test_open_edits_stay_few_in_a_regular_conversation():
    emitted = []
    search = RepairSearch(lambda *edit: emitted.append(edit))
    for number in range(1000):
        search.add("ua"[number % 2], "text", False)
        assert number - len(emitted) < 4


def test_audit_counts_faults_and_hashes_the_repair(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (1, 2, "assistant", "Hello."), (1, 5, "user", " \t"), (1, 6, "user", "And then"),
        (2, None, "user", "Why?"), (2, None, "assistant", None), (3, 4, None, "x."),
    ]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as seen", "2 as first")
    found = {row["conv_id"]: row for row in audit_conversations(table).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(found[1])[1:] == (
        2, 1, 1, 1, 2, 12, "KKKDDD", digest("system:Be brief.", "user:Hi!", "assistant:Hello."))
    assert tuple(found[2])[1:7] == (0, 1, 0, 0, 0, 7)
    assert found[2]["audit"] == "DKI" and found[2]["repaired_sha256"] == digest("user:Why?", "assistant:")
    assert found[3]["audit"] == "D" and found[3]["repaired_sha256"] == digest("")
    assert audit_conversations(table.limit(0)).count() == 0


def test_repaired_turns_are_whole_and_in_order(spark):
    chance = random.Random(7)
    names = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    rows = [(conv, turn, names[chance.choice("suuaax")], f"Turn {chance.randrange(9)}.")
            for conv in range(40) for turn in range(conv)]
    table = spark.createDataFrame(rows, SCHEMA)
    repaired = repair_conversations(table).orderBy("conv_id", "position").collect()
    hashes = {row["conv_id"]: row["repaired_sha256"] for row in audit_conversations(table).collect()}
    for conv, turns in itertools.groupby(repaired, key=lambda row: row["conv_id"]):
        turns = list(turns)
        assert [row["position"] for row in turns] == list(range(len(turns)))
        assert WHOLE.fullmatch("".join(row["role"][0] for row in turns))
        lines = "\n".join(f"{row['role']}:{row['text']}" for row in turns)
        assert hashes[conv] == hashlib.sha256(lines.encode()).hexdigest()


def test_very_long_text_and_repeats_far_apart(spark):
    long_text = "word " * 400_000 + "end."
    rows = [(1, 0, "user", long_text), (1, 1, "assistant", "Yes."), (1, 2, "user", long_text)]
    found = audit_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert (found["duplicate"], found["audit"]) == (1, "KKD")
