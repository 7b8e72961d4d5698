"""Score texts for toxicity by their nearest labelled examples.

A text is a vector of word weights: (1 + ln of its count) times ln(documents / documents
with the word), at length 1. Words that tell toxic from other examples count, the rest do
not. The examples with the highest cosine vote, near ones with more weight, and the share
of votes is turned into a probability that fits how the examples themselves turn out when
each is judged by the others. The nearest examples are returned as evidence.

The search is exact. Examples stand in blocks of an inverted index that keeps, for each
word, the largest weight in each block. That bounds the cosine of everything in a block,
so blocks that cannot change the nearest examples are skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.llm.workspace import Workspace

WORDS = re.compile(r"[^\W\d_]+")
BLOCK = 64
ROWS = 512
#: Cosines count in steps of a millionth; equal ones go by the order of the examples.
STEPS = 1_000_000
PLACES = 1 << 24


def _term_counts(text: str | None, places: dict[str, int]) -> Counter:
    """How often a text has each known word."""
    return Counter(filter(places.__contains__, WORDS.findall((text or "").lower())))


class NearestExamples:
    """Labelled examples in a block-max inverted index, and what their votes mean.

    ``counts`` has a row per example and a column per word; ``votes`` is each example's
    weight in a vote.
    """

    def __init__(self, ids, labels, votes, words: list[str], rarity, counts, nearest: int):
        self.places = {word: at for at, word in enumerate(words)}
        self.rarity = np.asarray(rarity, np.float32)
        vectors = self._weigh(np.asarray(counts, np.float32).reshape(len(ids), len(words)))
        # Examples with the same main word stand together, which keeps the bounds of a block low.
        main = np.where(vectors.any(axis=1), vectors.argmax(axis=1), len(words)) if words else np.zeros(len(ids))
        order = np.lexsort((np.asarray(ids), main))
        self.ids, self.labels = np.asarray(ids)[order], np.asarray(labels, float)[order]
        self.votes, self.vectors = np.asarray(votes, float)[order], vectors[order]
        self.nearest = min(nearest, max(1, len(ids)))
        self.highest = np.zeros((-(-len(ids) // BLOCK), len(words)), np.float32)
        for block in range(len(self.highest)):
            self.highest[block] = self.vectors[block * BLOCK : (block + 1) * BLOCK].max(axis=0)
        silent = ~self.vectors.any(axis=1)
        every = self.votes[silent].sum() or self.votes.sum()
        toxic = (self.votes * self.labels)[silent if silent.any() else slice(None)].sum()
        self.without_words = toxic / every if every else 0.0
        self.slope, self.shift = 1.0, 0.0
        if len(ids):
            self._calibrate()

    def _weigh(self, counts: np.ndarray) -> np.ndarray:
        weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * self.rarity
        return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)

    def search(self, vectors: np.ndarray, more: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Places of the nearest examples of each vector, best first, and their cosines.

        Examples without a common word have cosine 0 and come last.
        """
        wanted = self.nearest + more
        best = np.full((len(vectors), wanted), -1, np.int64)
        bounds = vectors @ self.highest.T
        for block in np.argsort(-bounds.max(axis=0, initial=0), kind="stable"):
            open_rows = np.flatnonzero(
                (bounds[:, block] > 0) & ((bounds[:, block] + 2e-6) * STEPS >= best[:, -1] // PLACES))
            if not len(open_rows):
                continue
            at = block * BLOCK
            cosines = vectors[open_rows] @ self.vectors[at : at + BLOCK].T
            places = PLACES - 1 - np.arange(at, at + cosines.shape[1])
            keys = np.where(cosines > 0, np.rint(cosines * STEPS).astype(np.int64) * PLACES + places, -1)
            best[open_rows] = -np.sort(-np.hstack([best[open_rows], keys]), axis=1)[:, :wanted]
        return np.where(best >= 0, PLACES - 1 - best % PLACES, -1), np.maximum(best // PLACES, 0) / STEPS

    def _share(self, found: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Share of toxic votes among the examples found; an example's vote falls with its distance."""
        votes = np.where(found >= 0, self.votes[found] * cosines / (1.1 - cosines), 0)
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[found]).sum(axis=1) / np.maximum(total, 1e-12),
                        self.without_words)

    def _calibrate(self) -> None:
        """Fit a logistic curve from vote shares to labels, each example judged by the others."""
        shares = np.empty(len(self.ids))
        for at in range(0, len(self.ids), ROWS):
            found, cosines = self.search(self.vectors[at : at + ROWS], more=1)
            own = found == np.arange(at, at + len(found))[:, None]
            own[~own.any(axis=1), -1] = True
            kept = (len(found), found.shape[1] - 1)
            shares[at : at + ROWS] = self._share(found[~own].reshape(kept), cosines[~own].reshape(kept))
        x = np.column_stack([self._odds(shares), np.ones(len(shares))])
        fitted = np.array([1.0, 0.0])
        weights = self.votes / self.votes.sum() * len(self.votes)

        def loss(curve: np.ndarray) -> float:
            odds = x @ curve
            misfit = weights * (np.logaddexp(0, odds) - self.labels * odds)
            return misfit.sum() + ((curve - [1.0, 0.0]) ** 2).sum() / 2

        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
            pull = x.T @ (weights * (self.labels - chance)) - (fitted - [1.0, 0.0])
            step = np.linalg.solve((x.T * (weights * chance * (1 - chance))) @ x + np.eye(2), pull)
            while loss(fitted + step) > loss(fitted) and np.abs(step).max() > 1e-9:
                step /= 2  # a full step may overshoot where votes part the labels cleanly
            fitted += step
        self.slope, self.shift = max(0.05, fitted[0]), fitted[1]

    @staticmethod
    def _odds(shares: np.ndarray) -> np.ndarray:
        held = np.clip(shares, 0.01, 0.99)
        return np.log(held / (1 - held))

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability that each text is toxic, with its nearest examples and their cosines."""
        counts = np.zeros((len(texts), len(self.places)), np.float32)
        for row, text in enumerate(texts):
            for word, count in _term_counts(text, self.places).items():
                counts[row, self.places[word]] = count
        found, cosines = self.search(self._weigh(counts))
        if not len(self.ids):
            return np.zeros(len(texts)), found, cosines
        odds = self.slope * self._odds(self._share(found, cosines)) + self.shift
        return 1 / (1 + np.exp(-odds)), found, cosines


def _telling_words(examples: DataFrame, totals: dict[int, int], most: int, least_sure: float) -> list[str]:
    """Words that stand in clearly more toxic than other examples, the clearest first."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                own = list(set(WORDS.findall((text or "").lower())))
                yield pa.record_batch([pa.array(own, pa.string()), pa.array([label] * len(own), pa.int32())],
                                      ["word", "label"])

    toxic, clean = max(1, totals.get(1, 0)), max(1, totals.get(0, 0))
    in_toxic, in_clean = F.sum("label"), F.sum(1 - F.col("label"))
    share = (F.col("in_toxic") + F.col("in_clean")) / F.lit(toxic + clean)
    sure = (F.col("in_toxic") / toxic - F.col("in_clean") / clean) / F.sqrt(
        F.greatest(share * (1 - share), F.lit(1e-12)) * (1 / toxic + 1 / clean))
    found = (
        examples.select("text", "label").mapInArrow(words, "word string, label int")
        .groupBy("word").agg(in_toxic.alias("in_toxic"), in_clean.alias("in_clean"))
        .where("in_toxic >= 4").withColumn("sure", sure).where(F.col("sure") >= least_sure)
        .orderBy(F.desc("sure"), "word").limit(most)
    )
    return [row["word"] for row in found.select("word").collect()]


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, examples: int = 6000, words: int = 500,
    nearest: int = 15, least_sure: float = 6.0,
) -> NearestExamples:
    """Learn from ``labels`` (``doc_id, toxic``) on ``documents`` (``doc_id, text``).

    At most ``examples`` different labelled texts are kept, up to half of them toxic, picked
    by a hash of the text; copies count once, with the label that most of them have. At most
    ``words`` words count, those whose shares in toxic and other examples lie ``least_sure``
    standard errors apart. How rare a word is, is counted over all documents. Rows with a
    NULL id, text or label are not learned from. Without labelled rows every score is 0.
    """
    work = Workspace(documents.sparkSession, "toxicity")
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("label"))
    texts = work.save(
        documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("key")).join(marks, "doc_id")
        .groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.round(F.avg("label")).cast("int").alias("label")),
        "labelled-texts")
    totals = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    pick = lambda label: texts.where(F.col("label") == label).orderBy("key").limit(examples // 2)
    picked = pick(0).union(pick(1))  # at most ``examples`` rows of three numbers
    chosen = work.save(
        documents.select("doc_id", "text", F.xxhash64("text").alias("key"))
        .join(F.broadcast(picked), ["doc_id", "key"]).dropDuplicates(["doc_id", "key"]), "examples")
    kept = {row["label"]: row["count"] for row in chosen.groupBy("label").count().collect()}
    vocabulary = _telling_words(chosen, kept, words, least_sure)
    places = {word: at for at, word in enumerate(vocabulary)}

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = Counter(), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch["text"]:
                held.update(_term_counts(text.as_py(), places).keys())
        yield pa.record_batch([pa.array([*held, None], pa.string()), pa.array([*held.values(), rows], pa.int64())],
                              ["word", "documents"])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, len(places)), np.int32)
            for row, text in enumerate(batch["text"].to_pylist()):
                for word, count in _term_counts(text, places).items():
                    rows[row, places[word]] = count
            counts = pa.array([row.tobytes() for row in rows], pa.binary())
            yield pa.record_batch([batch["doc_id"], batch["label"], counts], ["doc_id", "label", "counts"])

    spread = {
        row["word"]: row["documents"]
        for row in documents.select("text").mapInArrow(holders, "word string, documents long")
        .groupBy("word").agg(F.sum("documents").alias("documents")).collect()
    }
    table = (
        chosen.select(F.col("doc_id").cast("long").alias("doc_id"), "label", "text")
        .mapInArrow(profile, "doc_id long, label int, counts binary").toArrow().sort_by("doc_id")
    )
    labels_kept = np.array(table["label"].to_pylist(), int)
    # Votes restore the proportions that picking equal numbers of both labels has changed.
    votes = [totals[label] / kept[label] for label in labels_kept]
    rarity = [np.log(spread.get(None, 0) / spread[word]) + 0.01 for word in vocabulary]
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32)
    return NearestExamples(np.array(table["doc_id"].to_pylist(), np.int64), labels_kept, votes, vocabulary,
                           rarity, counts, nearest)


def score_toxicity(text: Column, model: NearestExamples, evidence: int = 3) -> Column:
    """A struct of ``score`` (0 to 1) and ``evidence`` for a text column.

    ``evidence`` lists the nearest examples, best first, with ``doc_id``, ``similarity`` and
    ``toxic``. The whole text counts. NULL, empty texts and texts without a telling word have
    no evidence, and score as examples without such words do.
    """

    @F.arrow_udf("struct<score:double,evidence:array<struct<doc_id:long,similarity:double,toxic:boolean>>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores, ends, places, near = [np.empty(0)], [0], [np.empty(0, int)], [np.empty(0)]
            for start in range(0, len(batch), ROWS):
                part, found, cosines = model.score(batch.slice(start, ROWS).to_pylist())
                found, cosines = found[:, :evidence], cosines[:, :evidence]
                scores.append(part)
                ends.extend(ends[-1] + np.cumsum((found >= 0).sum(axis=1)))
                places.append(found[found >= 0])
                near.append(cosines[found >= 0])
            at = np.concatenate(places).astype(int)
            examples = pa.StructArray.from_arrays(
                [pa.array(model.ids[at], pa.int64()), pa.array(np.concatenate(near), pa.float64()),
                 pa.array(model.labels[at] > 0, pa.bool_())], ["doc_id", "similarity", "toxic"])
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(scores), pa.float64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), examples)], ["score", "evidence"])

    return scored(text)
