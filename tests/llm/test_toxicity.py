"""Toxicity scores: exact search and held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tripforge.llm.toxicity import PLACES, STEPS, NearestExamples, fit_toxicity_model, score_toxicity

CALM = [f"calm{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
RUDE = [f"rude{letter}" for letter in "abcdef"]


def texts(chance, rows):
    made = []
    for number in range(rows):
        toxic = int(chance.random() < 0.2)
        words = chance.choices(CALM, k=30) + chance.choices(RUDE, k=3) * toxic
        chance.shuffle(words)
        made.append((number, " ".join(words).capitalize(), toxic))
    return made


def test_search_equals_comparing_with_every_example():
    chance = np.random.default_rng(4)
    counts = chance.poisson(0.15, (700, 40))
    model = NearestExamples(np.arange(700), chance.integers(0, 2, 700), np.ones(700), [f"w{n}" for n in range(40)],
                            np.linspace(1, 3, 40), counts, 9)
    asked = model._weigh(chance.poisson(0.15, (90, 40)).astype(np.float32))
    found, cosines = model.search(asked)
    keys = np.rint(asked @ model.vectors.T * STEPS).astype(np.int64)
    keys = np.where(keys > 0, keys * PLACES + PLACES - 1 - np.arange(700), -1)
    best = -np.sort(-keys, axis=1)[:, :9]
    near = np.maximum(best // PLACES, 0) / STEPS
    assert np.allclose(cosines, near, atol=2 / STEPS)
    assert (found >= 0).sum() == (best >= 0).sum()


def test_held_out_texts_are_told_apart(spark):
    rows = texts(random.Random(1), 900)
    rows += [(2000 + copy, rows[0][1], 1 - rows[0][2]) for copy in range(2)]  # copies with the other label
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    documents = table.drop("toxic").withColumn("key", F.lit("x")).withColumn("label", F.lit(9))
    model = fit_toxicity_model(documents, table.where("doc_id % 3 <> 1").select("doc_id", "toxic"))
    assert set(model.places) >= set(RUDE)
    found = documents.select("doc_id", score_toxicity(F.col("text"), model).alias("found")).join(table, "doc_id")
    wrong = found.where("doc_id % 3 = 1 and (found.score >= 0.5) <> (toxic = 1)").count()
    assert wrong <= 3
    shown = found.where("doc_id % 3 = 1 and toxic = 1").select("found.evidence").first()["evidence"]
    assert len(shown) == 3 and all(example["toxic"] for example in shown)


def test_odd_rows_and_missing_labels(spark):
    odd = spark.createDataFrame(
        [(1, None), (2, ""), (3, "RudeA " * 300_000), (None, "rudea"), (3, "again")], "doc_id long, text string")
    rows = spark.createDataFrame(texts(random.Random(2), 300), "doc_id long, text string, toxic int")
    model = fit_toxicity_model(rows, rows.select("doc_id", "toxic").union(
        spark.createDataFrame([(None, 1), (5, None)], "doc_id long, toxic int")))
    scores = [row[0] for row in odd.select(score_toxicity(F.col("text"), model)["score"]).collect()]
    assert scores[0] == scores[1] == scores[4] < 0.5 < min(scores[2], scores[3])
    unlabelled = fit_toxicity_model(rows, rows.select("doc_id", "toxic").limit(0))
    assert odd.select(score_toxicity(F.col("text"), unlabelled)["score"].alias("s")).where("s = 0").count() == 5
    assert odd.limit(0).select(score_toxicity(F.col("text"), model)).count() == 0
    empty = fit_toxicity_model(rows.limit(0), rows.select("doc_id", "toxic"))
    assert not len(empty.ids)
