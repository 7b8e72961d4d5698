"""Encode and decode text with a SentencePiece model, many words at a time.

A text falls into words at its spaces. Words of equal length advance together through a
lattice (rare long ones are padded to a common length): at every position the hashes of all substrings that end there are looked up
among the sorted hashes of the model's pieces, and one vectorised maximum over the piece
lengths stores a back pointer for each word.

For a unigram model the maximum is over scores (Viterbi). A byte-pair model defines its
result by merges, not by scores. There a step scores 1 if the piece may follow the last
piece of the best path to its start, which holds for exactly one length, and 0 otherwise.
Two pieces may stand side by side if no merge across their border comes before the merges
that built them. This gives the same ids as merging.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.float64(np.inf)
CACHED_WORDS = 500_000
PART = 1_000_000  # characters or ids that are unpacked at a time


def _spread(chars: np.ndarray) -> np.ndarray:
    """Mix code points so that sums of their products rarely meet."""
    mixed = (chars.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def _matrix(words: Sequence[str]) -> np.ndarray:
    """Code points of equally long words, one word a row."""
    joined = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, "<u4").reshape(len(words), -1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of ``wanted`` in sorted ``keys``, -1 where missing."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class PieceModel:
    """Pieces of a SentencePiece model, ready for vectorised look-ups."""

    def __init__(self, pieces: list[tuple[str, float, int]], merges: bool):
        self.merges = merges
        self.pieces = [piece for piece, _, _ in pieces]
        self.scores = np.array([score for _, score, _ in pieces], np.float64)
        self.unknown = next((i for i, p in enumerate(pieces) if p[2] == UNKNOWN), 0)
        self.bytes = np.full(256, self.unknown, np.int32)
        for i, (piece, _, kind) in enumerate(pieces):
            if kind == BYTE:
                self.bytes[int(piece[3:-1], 16)] = i
        usable = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind == NORMAL}
        if any(SPACE in piece.lstrip(SPACE) for piece in usable):
            raise ValueError("pieces that span several words are not supported")
        self.runs = {len(p): i for p, i in usable.items() if set(p) == {SPACE}}
        words = {p: i for p, i in usable.items() if not p.startswith(SPACE * 2)}
        self.longest = max(map(len, words), default=1)
        if merges:
            words = self._grow(words)
        self.joints = {piece[at : at + 2] for piece in words for at in range(len(piece) - 1)}
        hashes = np.array([self._hash(piece) for piece in words], np.uint64)
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(list(words.values()), np.int32)[order]
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.keys >> np.uint64(44)] = True
        newline = "" if any("\n" in piece for piece in words) else "\n"
        self.cut = re.compile(f"{SPACE}*[^{SPACE}{newline}]+|{SPACE}+" + ("|\n" if newline else ""))
        raw = [
            bytes([int(p[3:-1], 16)]) if kind == BYTE
            else b"" if kind == CONTROL
            else " ⁇ ".encode() if kind == UNKNOWN
            else p.replace(SPACE, " ").encode()
            for p, _, kind in pieces
        ]
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_sizes = np.array([len(r) for r in raw])
        self.raw_starts = np.cumsum(self.raw_sizes) - self.raw_sizes

    @staticmethod
    def load(path: str) -> PieceModel:
        """Read a model file. Only models that leave characters as they are can be used."""
        from sentencepiece import sentencepiece_model_pb2

        with open(path, "rb") as file:
            proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        rules, kind = proto.normalizer_spec, proto.trainer_spec.model_type
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("the model changes characters or spaces before it encodes")
        if kind not in (1, 2):
            raise ValueError("only unigram and byte-pair models are supported")
        return PieceModel([(p.piece, p.score, p.type) for p in proto.pieces], kind == 2)

    @staticmethod
    def _hash(piece: str) -> np.uint64:
        total = np.zeros(1, np.uint64)
        for value in _spread(_matrix([piece])[0]):
            total = total * BASE + value
        return total[0]

    def _grow(self, words: dict[str, int]) -> dict[str, int]:
        """Find how merges build each piece, and drop pieces that merges cannot reach."""
        count = len(self.pieces)
        self.left, self.right = np.full(count, -1), np.full(count, -1)
        self.born = np.zeros(count)
        reached = {}
        for piece, i in sorted(words.items(), key=lambda item: len(item[0])):
            parts = list(piece)
            while len(parts) > 2:
                at = self._best(parts, words)
                if at is None:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if len(piece) > 1 and (len(parts) != 2 or not all(part in reached for part in parts)):
                continue
            reached[piece] = i
            if len(piece) > 1:
                self.left[i], self.right[i] = (reached[part] for part in parts)
                self.born[i] = max(-self.scores[i], self.born[self.left[i]], self.born[self.right[i]])
        pairs = {
            reached[p[:cut]] * count + reached[p[cut:]]: -self.scores[i]
            for p, i in words.items()
            for cut in range(1, len(p))
            if p[:cut] in reached and p[cut:] in reached
        }
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[key] for key in self.pair_keys.tolist()])
        return reached

    def _best(self, parts: list[str], words: dict[str, int]) -> int | None:
        """The first of the best pairs to merge."""
        known = [(-self.scores[words[a + b]], at)
                 for at, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in words]
        return min(known)[1] if known else None

    def _may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merges leave the border between two pieces alone; -1 stands for an unmergeable character."""
        pairs, back = np.unique(before.astype(np.int64) * len(self.pieces) + piece, return_inverse=True)
        first, second = pairs // len(self.pieces), pairs % len(self.pieces)
        fine = np.ones(len(pairs), bool)
        rows = np.flatnonzero(pairs >= 0)
        a, a_gone = first[rows], np.full(len(rows), NEVER)
        while len(rows):
            some, b, b_gone = np.arange(len(rows)), second[rows], np.full(len(rows), NEVER)
            while len(some):
                at = _find(self.pair_keys, a[some] * len(self.pieces) + b)
                time = np.maximum(np.maximum(self.born[a[some]], self.born[b]), self.pair_ranks[at])
                crossed = (at >= 0) & (time < a_gone[some]) & (time <= b_gone)
                fine[rows[some[crossed]]] = False
                more = ~crossed & (self.left[b] >= 0)
                some, b, b_gone = some[more], self.left[b[more]], self.born[b[more]]
            more = fine[rows] & (self.right[a] >= 0)
            rows, a, a_gone = rows[more], self.right[a[more]], self.born[a[more]]
        return fine[back]

    def _paths(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Joined ids of words and their number for each word.

        -1 - code point stands for a character without a piece.

        Shorter words are padded with a code that no piece has and end earlier.
        """
        sizes = np.array([len(word) for word in words])
        count, length = len(words), int(sizes.max())
        chars = _matrix([word.ljust(length, "\0") for word in words])
        sums = np.zeros((length + 1, count), np.uint64)
        for at, values in enumerate(_spread(chars.T)):
            sums[at + 1] = sums[at] * BASE + values
        powers = np.cumprod(np.full(self.longest, BASE))[:, None]
        best = np.zeros((length + 1, count))
        last = np.full((length + 1, count), -1, np.int32)
        step = np.zeros((length + 1, count), np.int32)
        lowest, every = self.scores.min() - 10, np.arange(count)
        for end in range(1, length + 1):
            most = min(end, self.longest)
            starts = np.arange(end - 1, end - most - 1, -1)
            hashes = sums[end] - sums[starts] * powers[:most]
            rows, known = np.nonzero(self.likely[hashes >> np.uint64(44)])
            at = _find(self.keys, hashes[rows, known])
            rows, known, at = rows[at >= 0], known[at >= 0], at[at >= 0]
            ids = np.full((most, count), -1, np.int32)
            ids[rows, known] = self.ids[at]
            score = np.full((most, count), -NEVER)
            piece, start = ids[rows, known], starts[rows]
            if self.merges:
                score[rows, known] = (start == 0) | self._may_follow(last[start, known], piece)
            else:
                score[rows, known] = best[start, known] + self.scores[piece]
            alone = ids[0] < 0
            score[0, alone] = 0.5 if self.merges else best[end - 1, alone] + lowest
            choice = score.argmax(axis=0)
            best[end], last[end], step[end] = score[choice, every], ids[choice, every], choice + 1
        none = np.iinfo(np.int64).min
        out, at = np.full((count, length), none), sizes.copy()
        while len(rows := np.flatnonzero(at > 0)):
            end = at[rows]
            found = last[end, rows]
            out[rows, end - 1] = np.where(found >= 0, found, -1 - chars[rows, end - 1].astype(np.int64))
            at[rows] -= step[end, rows]
        taken = out != none
        return out[taken], taken.sum(axis=1)

    def _with_bytes(self, ids: np.ndarray) -> np.ndarray:
        """Spell characters without a piece as bytes."""
        if not len(ids) or ids.min() >= 0:
            return ids.astype(np.int32)
        spelled = [
            [i] if i >= 0 else self.bytes[list(chr(-1 - i).encode("utf-8", "replace"))] for i in ids.tolist()
        ]
        return np.concatenate(spelled).astype(np.int32)

    def _parts(self, word: str) -> list[str]:
        """A long word, cut between characters that no piece holds side by side."""
        if len(word) <= 16:
            return [word] if word else []
        cuts = [at for at in range(1, len(word)) if word[at - 1 : at + 1] not in self.joints]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]

    def _run(self, length: int) -> list[int]:
        """Pieces of a run of spaces: merged from the left, all merges being equal."""
        most = max(self.runs, default=1)
        whole = max(length // most - 1, 0)
        parts = [1] * (length - whole * most)
        while at := next((i for i in range(1, len(parts)) if parts[i - 1] + parts[i] in self.runs), 0):
            parts[at - 1 : at + 1] = [parts[at - 1] + parts[at]]
        return [self.runs[most]] * whole + [self.runs[part] for part in parts]

    def encode_words(self, words: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The words in a new order, their ids joined, and the number of ids of each."""
        plain = [word for word in words if len(word) <= 16 and not word.startswith(SPACE * 2) and word != SPACE]
        plain.sort(key=len)
        order, values, sizes = [], [], []
        for length, same in groupby(plain, len):
            same = list(same)
            for start in range(0, len(same), step := 200_000 // length):
                part = same[start : start + step]
                ids, counts = self._paths(part)
                if ids.min() < 0:
                    spelled = [self._with_bytes(one) for one in np.split(ids, np.cumsum(counts)[:-1])]
                    ids, counts = np.concatenate(spelled), np.array([len(one) for one in spelled])
                order += part
                values.append(ids.astype(np.int32))
                sizes.append(counts)
        if len(plain) < len(words):
            rare = [word for word in words if len(word) > 16 or word.startswith(SPACE * 2) or word == SPACE]
            found = self._encode_rare(rare)
            order += rare
            values += found
            sizes.append(np.array([len(ids) for ids in found]))
        return order, np.concatenate(values), np.concatenate(sizes)

    def _encode_rare(self, words: Sequence[str]) -> list[np.ndarray]:
        """Ids of long words and of words that start with several spaces."""
        split = []
        for word in words:
            rest = word.lstrip(SPACE)
            spaces = len(word) - len(rest)
            split.append((self._parts(SPACE * (spaces > 0 and bool(rest)) + rest), spaces))
        by_length: dict[int, list[str]] = {}
        for part in {part for parts, _ in split for part in parts}:
            by_length.setdefault(1 << len(part).bit_length(), []).append(part)
        known = {}
        for length, same in by_length.items():
            for start in range(0, len(same), step := max(1, 200_000 // length)):
                ids, counts = self._paths(some := same[start : start + step])
                known |= zip(some, map(self._with_bytes, np.split(ids, np.cumsum(counts)[:-1])), strict=True)
        found = []
        for parts, spaces in split:
            ids = np.concatenate([np.empty(0, np.int32), *[known[part] for part in parts]])
            if spaces > 1 or not parts:
                alone = len(ids) > 0 and ids[0] == self.runs.get(1)
                run = self._run(spaces - (len(ids) > 0 and not alone))
                ids = np.concatenate([run, ids[1:] if alone else ids]).astype(np.int32)
            found.append(ids)
        return found


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Stretches of ``values`` in the order of ``wanted``, joined."""
    lengths = sizes[wanted]
    shift = np.repeat(starts[wanted] - np.cumsum(lengths) + lengths, lengths)
    return values[np.arange(len(shift)) + shift]


class Encoder:
    """Encodes texts and remembers the ids of recent words."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.values = np.empty(0, np.int32)
        self.starts = self.sizes = np.empty(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode new words together."""
        order, values, sizes = self.model.encode_words(words)
        self.known |= zip(order, range(len(self.sizes), len(self.sizes) + len(order)), strict=True)
        self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.values = np.concatenate([self.values, values])

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Lists of ids; NULL stays NULL."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        split = [self.model.cut.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if fresh := [word for word in set().union(*split) if word not in self.known]:
            self.learn(fresh)
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        words = np.cumsum([0, *map(len, split)])
        tokens = np.concatenate([[0], np.cumsum(self.sizes[numbers])])[words].astype(np.int32)
        ids = _gather(self.values, self.starts, self.sizes, numbers)
        missing = pa.array([text is None for text in texts])
        return pa.ListArray.from_arrays(pa.array(tokens), pa.array(ids), mask=missing)


def decode(model: PieceModel, ids: np.ndarray) -> str:
    """The text of a list of ids, without the space that encoding puts first."""
    joined = _gather(model.raw, model.raw_starts, model.raw_sizes, ids).tobytes().decode("utf-8", "replace")
    return joined.removeprefix(" ")


def _parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Texts or lists of ids in their order, about a million characters or ids at a time.

    A batch may hold many long texts. Only the part at hand is unpacked and answered.
    """
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
        ends = np.cumsum(pc.fill_null(length(batch), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + PART, "right")))
            yield batch.slice(start, end - start)
            start = end


def encoded_parts(batches: Iterator[pa.Array], model: PieceModel) -> Iterator[pa.Array]:
    """Piece ids of texts, in arrays of bounded size."""
    encoder = Encoder(model)
    for part in _parts(batches):
        yield encoder.encode(part.to_pylist())


def decoded_parts(batches: Iterator[pa.Array], model: PieceModel) -> Iterator[pa.Array]:
    """Texts of lists of ids, in arrays of bounded size."""
    for part in _parts(batches):
        yield pa.array([decode(model, one.values.to_numpy()) if one.is_valid else None for one in part], pa.string())


def encode_text(text: Column, model: PieceModel) -> Column:
    """Piece ids of a text column: NULL for NULL, an empty list for an empty text."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encoded_parts(batches, model)

    return encoded(text)


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """The text of a column of id lists."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return decoded_parts(batches, model)

    return decoded(ids)
