"""Stages of the corpus pipeline on repeated ids, NULLs, clashing columns and no rows. All texts are made up."""

from __future__ import annotations

import pytest

from corpus_pipeline import drop_copies, drop_near_copies, encode, keep_languages, mix

KINDS = ("doc_id long, text string, lang string, source string, gone int, passes int, pass int, taken_id int, "
         "component_id int, row int, size int, kept int")
LONG = " ".join(f"word{number}" for number in range(60))


def table(spark, rows):
    return spark.createDataFrame([(*row, "en", "s", *range(8)) for row in rows], KINDS)


def texts(found):
    return sorted((row["text"] or "" for row in found.collect()))


@pytest.mark.parametrize("stage", [keep_languages, drop_copies, drop_near_copies, mix])
def test_columns_stay_and_no_rows_give_none(spark, stage):
    docs = table(spark, [(1, LONG), (2, "Some other words."), (3, None), (4, "")])
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    assert all(tuple(row)[4:] == tuple(range(8)) for row in found.collect())
    assert stage(spark, docs.limit(0), "").count() == 0


def test_texts_with_a_shared_or_missing_id_are_judged_one_by_one(spark):
    docs = table(spark, [(1, "a"), (1, "b"), (2, "a"), (None, "c"), (None, "c")])
    assert texts(drop_copies(spark, docs, "")) == ["a", "b", "c"]
    near = LONG.replace("word30", "changed")
    docs = table(spark, [(1, LONG), (1, "Some other words."), (2, near), (2, "And more.")])
    kept = texts(drop_near_copies(spark, docs, ""))
    assert len(kept) == 3 and {"And more.", "Some other words."} < set(kept)


def test_mix_takes_each_document_at_most_twice(spark):
    docs = table(spark, [(number % 7, f"text number {number}") for number in range(20)])
    taken = texts(mix(spark, docs, ""))
    assert 25 <= len(taken) <= 35 and max(map(taken.count, taken)) <= 2


def test_encoding_adds_piece_ids(spark):
    found = encode(spark, table(spark, [(1, "Hello"), (2, None), (3, "")]), "").orderBy("doc_id").collect()
    assert found[0]["piece_ids"] and not found[1]["piece_ids"] and found[2]["piece_ids"] == []
