"""Texts as SentencePiece numbers and back, with the next best ways to cut them.

A text is a lattice: each piece of the vocabulary that fits somewhere is an edge
with a score.  The forward pass finds the best score up to every place.  For
further segmentations a search runs from the end backwards and always continues
the path whose score plus the forward score up to its start is best; as that sum
is exactly what the path can still reach, complete paths come out in order.

No piece reaches over the blank before a word, so words are cut apart, each
distinct word is solved once per process, and the best alternatives of a text are
those of the words that lose least by them.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.words import slices

BLANK = "▁"         # stands for a blank in the model's pieces
REMEMBERED = 250_000  # solved words a process keeps, about
LONG_WORD = 32      # characters; longer words are solved one by one
SLOTS = 1 << 19     # of the table that finds pieces and their beginnings by hash
START_ONLY = -2     # stands for letters that only begin a piece
_TURN = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    pieces: tuple[str, ...]        # by number, with real blanks; control pieces are empty
    scores: dict[str, tuple[float, int]]
    bytes: tuple[int, ...]         # numbers of the 256 byte pieces
    byte_score: float


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Pieces and scores of a model with byte pieces; by default the one in ``TOKENIZER_DIR``.

    Merge models carry ranks instead of log chances.  By Zipf's law the
    chance of a piece falls with its rank, which gives its score here.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    numbers = range(model.get_piece_size())
    raw = [model.get_score(i) for i in numbers]
    plain = [i for i in numbers if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranked = all(float(raw[i]).is_integer() for i in plain)
    scores = {model.id_to_piece(i).replace(BLANK, " "): (-math.log(10 - raw[i]) if ranked else raw[i], i) for i in plain}
    plain = set(plain)
    return Vocabulary(tuple(model.id_to_piece(i).replace(BLANK, " ") if i in plain else "" for i in numbers), scores,
                      tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)),
                      min(s for s, _ in scores.values()) - 10)


class Segmenter:
    """Cuts words and texts by one vocabulary and remembers the words it has cut."""

    def __init__(self, vocabulary: Vocabulary):
        self.scores, self.byte_numbers, self.byte_score = vocabulary.scores, vocabulary.bytes, vocabulary.byte_score
        self.longest = max(map(len, self.scores))
        if any(" " in p.lstrip(" ") for p in self.scores):
            raise ValueError("a piece reaches over the blank between two words")
        lines = not any("\n" in p and len(p) > 1 for p in self.scores)
        self.words = re.compile(r"\n| *[^ \n]+| +" if lines else r" *[^ ]+| +")
        self.known: dict[str, tuple[bytes, float, float]] = {}
        self.slots, self.found = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)
        self.score_of = np.zeros(len(vocabulary.pieces))
        starts = {p[:n] for p in self.scores for n in range(1, len(p))} - self.scores.keys()
        for piece, number in [*((p, n) for p, (_, n) in self.scores.items()), *((p, START_ONLY) for p in starts)]:
            key = np.zeros(1, np.uint64)
            for code in piece:
                key = self._next(key, np.uint64(ord(code)))
            at = int(key[0] >> np.uint64(45))
            while self.slots[at]:
                at = (at + 1) % SLOTS
            self.slots[at], self.found[at] = key[0], number
        for score, number in self.scores.values():
            self.score_of[number] = score
        self.ways: dict[tuple[str, int], list[tuple[float, tuple[int, ...]]]] = {}

    @staticmethod
    def _next(key: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The hash of a piece from that of all but its last character."""
        key = (key + code + np.uint64(1)) * _TURN
        return key ^ (key >> np.uint64(29))

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the pieces with these hashes, ``START_ONLY`` or, if no piece begins so, -1."""
        at = (keys >> np.uint64(45)).astype(np.int64)
        held = self.slots[at]
        out = np.where(held == keys, self.found[at], -1)
        open_rows = np.flatnonzero((held != keys) & (held != 0))
        while len(open_rows):
            at[open_rows] = (at[open_rows] + 1) % SLOTS
            held = self.slots[at[open_rows]]
            hit = held == keys[open_rows]
            out[open_rows[hit]] = self.found[at[open_rows[hit]]]
            open_rows = open_rows[~hit & (held != 0)]
        return out

    def _edge(self, word: str, start: int, end: int) -> tuple[float, tuple[int, ...]] | None:
        """Score and numbers of the piece from ``start`` to ``end``; a character without one is its bytes."""
        found = self.scores.get(word[start:end])
        if found:
            return found[0], (found[1],)
        if end - start > 1:
            return None
        data = word[start].encode("utf-8", "surrogatepass")
        return self.byte_score * len(data), tuple(self.byte_numbers[b] for b in data)

    def _forward(self, word: str) -> tuple[list[float], list[float], list[int]]:
        """Best and second best score up to each place, and where the best last piece starts."""
        n, get, longest = len(word), self.scores.get, self.longest
        best, second, back = [0.0] + [-math.inf] * n, [-math.inf] * (n + 1), [0] * (n + 1)
        for i in range(n):
            here, other = best[i], second[i]
            for j in range(i + 1, min(n, i + longest) + 1):
                found = get(word[i:j])
                if found:
                    score = found[0]
                elif j == i + 1:
                    score = self._edge(word, i, j)[0]
                else:
                    continue
                total = here + score
                if total > best[j]:
                    second[j] = max(best[j], other + score)
                    best[j], back[j] = total, i
                elif total > second[j]:
                    second[j] = total
        return best, second, back

    def _solve_one(self, word: str) -> tuple[bytes, float, float]:
        best, second, back = self._forward(word)
        numbers, at = [], len(word)
        while at:
            numbers.append(self._edge(word, back[at], at)[1])
            at = back[at]
        flat = [x for part in reversed(numbers) for x in part]
        return np.array(flat, "<i4").tobytes(), best[-1], best[-1] - second[-1]

    def _solve_equal(self, words: list[str], size: int) -> None:
        """The forward pass over many words of one length at once."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, size).T.astype(np.uint64)
        best, second = np.full((2, size + 1, len(words)), -np.inf)
        best[0] = 0
        last, number = np.zeros((2, size + 1, len(words)), np.int32)
        spelled = np.ones(len(words), bool)
        for i in range(size):
            alive, keys = np.arange(len(words)), np.zeros(len(words), np.uint64)
            for j in range(i + 1, min(size, i + self.longest) + 1):
                keys = self._next(keys, codes[j - 1, alive])
                numbers = self._numbers(keys)
                if j == i + 1:
                    spelled &= numbers >= 0
                on = numbers != -1
                if not on.all():
                    alive, keys, numbers = alive[on], keys[on], numbers[on]
                if not len(alive):
                    break
                whole = numbers >= 0
                rows, numbers = alive[whole], numbers[whole]
                score = self.score_of[numbers]
                total, other, now = best[i, rows] + score, second[i, rows] + score, best[j, rows]
                better = total > now
                second[j, rows] = np.maximum(np.minimum(total, now), np.maximum(second[j, rows], other))
                rows = rows[better]
                best[j, rows], last[j, rows], number[j, rows] = total[better], i, numbers[better]
        at, every, out, place = np.full(len(words), size), np.arange(len(words)), np.zeros((len(words), size), "<i4"), np.full(len(words), size)
        while len(rows := np.flatnonzero((at > 0) & spelled)):
            place[rows] -= 1
            out[rows, place[rows]] = number[at[rows], rows]
            at[rows] = last[at[rows], rows]
        flat, width = out.tobytes(), 4 * size
        for w, n, ok, top, loss in zip(
                words, every.tolist(), spelled.tolist(), best[size].tolist(), (np.where(spelled, best[size], 0) - second[size]).tolist()):
            # A word with a character that has no piece needs bytes.
            self.known[w] = (flat[n * width + 4 * int(place[n]):(n + 1) * width], top, loss) if ok else self._solve_one(w)

    def learn(self, texts: list[list[str]]) -> None:
        """Solve all words of the given texts that are not known yet."""
        words = set().union(*texts)
        new = words - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = words
        by_size: dict[int, list[str]] = {}
        for word in new:
            by_size.setdefault(len(word), []).append(word)
        for size, group in by_size.items():
            if size <= LONG_WORD:
                self._solve_equal(group, size)
            else:
                self.known.update((w, self._solve_one(w)) for w in group)

    def ranked(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word, from the best on."""
        if (word, n) in self.ways:
            return self.ways[word, n]
        reach, out, count = self._forward(word)[0], [], 0
        paths = [(-reach[-1], 0, len(word), 0.0, ())]
        while paths and len(out) < n:
            _, _, at, score, numbers = heapq.heappop(paths)
            if not at:
                out.append((score, numbers))
                continue
            for start in range(max(0, at - self.longest), at):
                edge = self._edge(word, start, at)
                if edge:
                    count += 1
                    heapq.heappush(paths, (-(score + edge[0] + reach[start]), count, start, score + edge[0], edge[1] + numbers))
        if len(self.ways) >= REMEMBERED // 20:
            self.ways.clear()
        self.ways[word, n] = out
        return out

    def encode(self, texts: list[str], n: int = 1) -> list[tuple[bytes, float, list[dict]]]:
        """For each text the best numbers, their score, and up to ``n`` - 1 alternatives.

        An alternative has its ``score`` and the ``changes`` that make it: from
        number ``first`` on, ``old`` numbers give way to ``pieces``.
        """
        words = [self.words.findall(" " + t) if t else [] for t in texts]
        self.learn(words)
        return [self._joined(w, n) for w in words]

    def _joined(self, words: list[str], n: int) -> tuple[bytes, float, list[dict]]:
        if not words:
            return b"", 0.0, []
        parts, scores, losses = zip(*map(self.known.__getitem__, words))
        numbers, score = b"".join(parts), float(sum(scores))
        if n == 1:
            return numbers, score, []
        losses = np.array(losses)
        # The n - 1 words with the smallest losses hold all changes of the n best.
        near = np.argpartition(losses, n - 1)[:n - 1] if len(words) > n else np.arange(len(words))
        mixes: list[tuple[float, tuple]] = [(0.0, ())]
        for w in near.tolist():
            if losses[w] < math.inf:
                own = [(scores[w] - s, p) for s, p in self.ranked(words[w], n)]
                mixes = heapq.nsmallest(n, [(loss + more, picks + ((w, p),) if k else picks)
                                            for loss, picks in mixes for k, (more, p) in enumerate(own)], key=lambda m: m[0])
        ends = np.cumsum([0, *map(len, parts)]) // 4
        return numbers, score, [{"score": score - loss, "changes": [
            {"first": int(ends[w]), "old": int(ends[w + 1] - ends[w]), "pieces": list(p)} for w, p in sorted(picks)]}
            for loss, picks in mixes[1:]]


_segmenters: dict[int, Segmenter] = {}


def _segmenter(shared) -> Segmenter:
    """One segmenter for each vocabulary and process, so solved words serve later tasks too."""
    if shared.id not in _segmenters:
        _segmenters.clear()
        _segmenters[shared.id] = Segmenter(shared.value)
    return _segmenters[shared.id]


class _Shared(NamedTuple):
    id: int
    broadcast: object

    @property
    def value(self) -> Vocabulary:
        return self.broadcast.value


_CHANGES = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct(
    [("first", pa.int32()), ("old", pa.int32()), ("pieces", pa.list_(pa.int32()))])))]))
ENCODED = ("ids ARRAY<INT>, score DOUBLE, alternatives ARRAY<STRUCT<score: DOUBLE, "
           "changes: ARRAY<STRUCT<first: INT, old: INT, pieces: ARRAY<INT>>>>>")


def _fields(df: DataFrame) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema.fields)


def _share(df: DataFrame, vocabulary: Vocabulary) -> _Shared:
    return _Shared(hash(vocabulary.pieces), df.sparkSession.sparkContext.broadcast(vocabulary))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 1, text: str = "text",
                 keep: Sequence[str] = ("doc_id",), check: bool = False) -> DataFrame:
    """The columns named in ``keep`` with ``ids``, their ``score`` and ``alternatives``.

    ``decode_texts`` gives back every text exactly: unknown characters are
    written as bytes.  A null text has null ``ids``, an empty one none.  With
    ``n_best`` above 1, ``alternatives`` holds that many less one of the next
    best segmentations as changes of ``ids``, from the best on.  With ``check``, the
    numbers are decoded at once and ``restored`` says whether they give the text.
    """
    keep, shared = list(keep), _share(docs, vocabulary)
    source = docs.select(*keep, docs[text].alias("__text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenter(shared)
        written = _written(shared.value) if check else []
        for batch in batches:
            for a, b in slices(batch.column(len(keep)), 1 << 20):
                part = batch.slice(a, b - a)
                texts = part.column(len(keep))
                found = segmenter.encode([t or "" for t in texts.to_pylist()], n_best)
                ends = np.cumsum([0, *(len(f[0]) // 4 for f in found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join([f[0] for f in found]), "<i4"), mask=texts.is_null())
                columns = [*part.columns[:-1], ids, pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], _CHANGES)]
                if check:
                    columns.append(pa.array([_decoded(np.frombuffer(f[0], "<i4").tolist(), written) == (t or "")
                                             for f, t in zip(found, texts.to_pylist())], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, "ids", "score", "alternatives", *["restored"] * check])

    return source.mapInArrow(encode, _fields(docs.select(*keep)) + ENCODED + ", restored BOOLEAN" * check)


def _written(vocabulary: Vocabulary) -> list[bytes]:
    """The bytes that each number stands for."""
    written = [p.encode() for p in vocabulary.pieces]
    for value, number in enumerate(vocabulary.bytes):
        written[number] = bytes([value])
    return written


def _decoded(ids: list[int], written: list[bytes]) -> str:
    return b"".join([written[i] for i in ids])[1:].decode("utf-8", "replace")


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for; null for null."""
    shared = _share(encoded, vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = _written(shared.value)
        for batch in batches:
            texts = []
            for row in batch["ids"]:
                ids = None if not row.is_valid else row.values.to_numpy(zero_copy_only=False).tolist()
                texts.append(None if ids is None else _decoded(ids, written))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, _fields(encoded) + "decoded STRING")


def segmentations(encoded: DataFrame) -> DataFrame:
    """One row for each of the best segmentations: ``place`` from 0, ``score`` and full ``ids``; other columns stay."""
    others = [c for c in encoded.columns if c not in ("ids", "score", "alternatives")]
    changes = encoded.schema["alternatives"].dataType.elementType["changes"].dataType
    best = F.struct("score", F.lit(None).cast(changes).alias("changes"))
    ways = encoded.select(*others, "ids", F.posexplode(F.concat(F.array(best), "alternatives")).alias("place", "way"))
    # From the last change to the first, so that earlier places stay valid.
    changed = F.aggregate(F.reverse("way.changes"), F.col("ids"), lambda ids, c: F.concat(
        F.slice(ids, F.lit(1), c["first"]), c["pieces"], F.slice(ids, c["first"] + c["old"] + 1, F.size(ids))))
    return ways.select(*others, "place", "way.score", F.when(F.col("place") == 0, F.col("ids")).otherwise(changed).alias("ids"))
