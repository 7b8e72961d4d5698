"""Identify languages with a string kernel and kernel ridge regression.

Two texts are as similar as the number of character n-grams (of 1 to 4 characters,
present or not) that both hold, divided by the geometric mean of their own numbers. A
bounded sample of labelled texts is compared with landmarks from it (Nystroem), and a
ridge regression per language separates it from the rest. As the kernel is a product of
presence vectors, the landmarks and the regression fold into one weight per n-gram and
language, and texts are scored by matrix products over batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripforge.llm.workspace import Workspace

LONGEST = 4
CODE_BITS = 16
ROWS = 64
STEP = 1 << 20
NO_LANGUAGE = "und"


def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.array([chr(code).isalpha() for code in range(0x33480)] + [False])


def _presence(texts: list[str | None], letters: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Mark the hashed n-grams of each text in a row of ``out``; returns which have a letter.

    Texts are lowered, and everything but letters becomes a space. Three spaces part
    texts, so that no n-gram has letters of two.
    """
    gap = " " * (LONGEST - 1)
    lowered = [gap + (text or "").lower() for text in texts]
    out[: len(texts)] = 0
    flat, has = out.reshape(-1), np.zeros(len(texts), bool)
    codes = np.frombuffer((("".join(lowered)) + gap).encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.cumsum([len(text) for text in lowered])
    for start in range(0, int(ends[-1]), STEP):
        part = codes[start : start + STEP + LONGEST - 1]
        known = letters[np.minimum(part, len(letters) - 1)]
        part = np.where(known, part, 32).astype(np.uint32)
        size = min(STEP, int(ends[-1]) - start)
        rows = np.repeat(np.arange(len(texts), dtype=np.int32),
                         np.diff(np.clip(ends, start, start + size), prepend=start))
        has[np.unique(rows[known[:size]])] = True
        at = rows.astype(np.int64) << CODE_BITS
        gram = np.zeros(size, np.uint32)
        for length in range(LONGEST):
            gram = (gram + part[length : length + size] + np.uint32(length + 1)) * np.uint32(0x9E3779B1)
            gram ^= gram >> np.uint32(15)
            flat[at + (gram >> np.uint32(32 - CODE_BITS))] = 1
    return has


class LanguageModel:
    """Languages and the weights of n-grams for each."""

    def __init__(self, languages: list[str], weights: np.ndarray, shift: np.ndarray):
        self.languages, self.weights, self.shift = languages, weights, shift


def fit_language_model(
    labelled: DataFrame, sample_rows: int = 2000, landmarks: int = 300, ridge: float = 0.3
) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``sample_rows`` rows, with equal shares per language.

    Texts are picked by a hash, so the same rows give the same model, and copies of a text
    count once. Rows
    with a NULL in either column are not used. Without any row the model knows no language.
    """
    work = Workspace(labelled.sparkSession, "language-id")
    usable = labelled.where("text is not null and lang is not null").select(
        "text", F.col("lang").cast("string").alias("lang"), F.xxhash64(F.lit(5), "text").alias("key"))
    texts = work.save(usable.select("lang", "key").distinct(), "texts")
    counts = work.save(texts.groupBy("lang").count(), "counts")
    each = max(1, sample_rows // max(1, counts.count()))
    order = F.pmod("key", F.lit(1 << 30)) / F.lit(float(1 << 30))
    ranked = Window.partitionBy("lang").orderBy("order", "key")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, found = _letters(), np.zeros((1, 1 << CODE_BITS), np.float32)
        for batch in batches:
            bits = []
            for text in batch["text"].to_pylist():
                _presence([text], letters, found)
                bits.append(np.packbits(found[0] > 0).tobytes())
            yield pa.record_batch([batch["lang"], pa.array(bits, pa.binary())], ["lang", "bits"])

    picked = (
        texts.withColumn("order", order).join(counts, "lang")
        .where(F.col("order") * F.col("count") < 2 * each + 20)
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= each).select("lang", "key")
    )
    sample = (
        usable.join(F.broadcast(picked), ["lang", "key"])  # at most ``sample_rows`` pairs
        .dropDuplicates(["lang", "key"]).select("lang", "text").mapInArrow(features, "lang string, bits binary")
        .limit(sample_rows).toArrow().sort_by([("lang", "ascending"), ("bits", "ascending")])
    )
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((1 << CODE_BITS, 0), np.float32), np.zeros(0))
    packed = np.frombuffer(b"".join(sample["bits"].to_pylist()), np.uint8).reshape(sample.num_rows, -1)
    picked = np.unique(np.linspace(0, len(packed) - 1, min(landmarks, len(packed))).astype(int))
    shared, held = np.zeros((len(packed), len(picked))), np.zeros(len(packed))
    for start in range(0, packed.shape[1], 512):
        part = np.unpackbits(packed[:, start : start + 512], axis=1).astype(np.float32)
        shared += part @ part[picked].T
        held += part.sum(axis=1)
    held = np.sqrt(np.maximum(held, 1))
    kernel = shared / held[:, None] / held[picked]
    values, vectors = np.linalg.eigh(kernel[picked])
    strong = values > 1e-6 * values[-1]
    whiten = vectors[:, strong] / np.sqrt(values[strong])
    mapped = kernel @ whiten
    truth = np.where(np.array(sample["lang"].to_pylist())[:, None] == np.array(languages), 1.0, -1.0)
    shift = truth.mean(axis=0)
    solved = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ (truth - shift))
    by_landmark = (whiten @ solved) / held[picked][:, None]
    weights = np.unpackbits(packed[picked], axis=1).T.astype(np.float32) @ by_landmark.astype(np.float32)
    return LanguageModel(languages, weights, shift)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for a text column.

    The whole text counts. NULL and texts without a letter are ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters, found = _letters(), np.zeros((ROWS, 1 << CODE_BITS), np.float32)
        names = np.array([*model.languages, NO_LANGUAGE], object)
        for batch in batches:
            choices, scores = [np.empty(0, int)], [np.empty(0)]
            for start in range(0, len(batch), ROWS):
                texts = batch.slice(start, ROWS).to_pylist()
                known = _presence(texts, letters, found)
                if not model.languages:
                    choices.append(np.zeros(len(texts), int))
                    scores.append(np.zeros(len(texts)))
                    continue
                part = found[: len(texts)]
                raw = part @ model.weights / np.sqrt(np.maximum(part.sum(axis=1), 1))[:, None] + model.shift
                sure = np.exp(4 * (raw - raw.max(axis=1, keepdims=True)))
                choices.append(np.where(known, raw.argmax(axis=1), len(model.languages)))
                scores.append(np.where(known, 1 / sure.sum(axis=1), 0.0))
            yield pa.StructArray.from_arrays(
                [pa.array(names[np.concatenate(choices)], pa.string()), pa.array(np.concatenate(scores), pa.float64())],
                ["lang", "score"])

    return identified(text)
