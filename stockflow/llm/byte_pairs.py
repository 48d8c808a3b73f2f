"""Texts as numbers of a byte-level byte-pair vocabulary, and back.

A pattern first splits a text into pieces, and each piece is encoded by itself.
The pattern never looks back, so two scans that both start a piece at one place go
on alike.  Long texts are therefore cut into chunks that overlap, all chunks are
scanned at the same time, and each chunk takes over from the one before at the
first place where both start a piece.  Then the pieces between these places are
encoded, again in parallel, and their numbers are joined.  Decoding puts the bytes
of the numbers one after another.
"""

from __future__ import annotations

import array
import base64
import os
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.words import slices

# How the vocabulary's texts are split: English short forms, letters, digits, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space as the pattern knows it: for use in a pattern, and as single characters.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
BLANKS = frozenset(re.findall(f"[{WHITE}]", "".join(map(chr, range(0x3001)))))

CHUNK = 1 << 15       # characters that a chunk adds
OVERLAP = 1 << 10     # characters that it shares with the next one
LOOKAHEAD = 4         # a piece that ends so far before the end of a chunk doesn't depend on what follows
REMEMBERED = 150_000  # encoded pieces that a process keeps, about
DECODED = 256         # texts whose bytes are put together at once
LONG_PIECE = 64       # characters; longer pieces are not kept


def load_byte_pairs(rank_file: str | None = None) -> dict[bytes, int]:
    """Tokens and ranks from a file that holds them in base64 and decimal; by default the one in ``TOKENIZER_DIR``."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Encoder(dict):
    """The numbers of pieces and words, as bytes of 32-bit integers; solved on first use."""

    # White space and the word after it.  A piece always starts where white space follows something else.
    words = staticmethod(re.compile(f" [^{WHITE}]+|[{WHITE}]*[^{WHITE}]+|[{WHITE}]+").findall)
    pieces = staticmethod(regex.compile(PATTERN).findall)

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.pairs = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.widths = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
        self.widths[list(ranks.values())] = list(map(len, ranks))

    def __missing__(self, piece: str) -> bytes:
        numbers = array.array("i", self.pairs.encode_ordinary(piece)).tobytes()
        if len(piece) <= LONG_PIECE:
            self[piece] = numbers
        return numbers

    def _learn(self, texts: list[list[str]]) -> None:
        """Solve all new words at once that have white space before them and none at their end."""
        if len(self) > REMEMBERED:
            self.clear()
        new = [w for w in set().union(*texts) - self.keys() if len(w) <= LONG_PIECE and w[0] in BLANKS and w[-1] not in BLANKS]
        numbers = np.array(self.pairs.encode_ordinary("".join(new)), "<i4")
        ends = np.searchsorted(np.cumsum(self.widths[numbers]), np.cumsum([len(w.encode()) for w in new]), side="right") * 4
        numbers, start = numbers.tobytes(), 0
        for word, end in zip(new, ends.tolist()):
            self[word] = numbers[start:end]
            start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """The numbers of each text."""
        texts = [self.words(t) for t in texts]
        self._learn(texts)
        return [b"".join(map(self.__getitem__, words)) for words in texts]

    def encode_part(self, text: str, start: int, end: int | None) -> bytes:
        """Numbers of the pieces from ``start`` up to ``end``, where pieces start, or all the rest."""
        found, at, end = [], start, len(text) if end is None else end
        for piece in self.pieces(text[start:end + LOOKAHEAD]):
            if at >= end:
                break
            found.append(piece)
            at += len(piece)
        return b"".join(map(self.__getitem__, found))


_encoders: dict[str, Encoder] = {}


class _Shared(NamedTuple):
    """A vocabulary that tasks fetch once, and the name of the encoder that a process keeps for it."""
    name: str
    broadcast: object

    def encoder(self) -> Encoder:
        if self.name not in _encoders:
            _encoders.clear()
            _encoders[self.name] = Encoder(self.broadcast.value)
        return _encoders[self.name]


def _numbers(found: list[bytes], missing: pa.Array) -> pa.Array:
    ends = np.cumsum([0, *map(len, found)]) // 4
    return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(found), "<i4"), mask=missing)


def _chunks(texts: DataFrame) -> DataFrame:
    """``digest``, ``place`` and ``text`` of each chunk of (``digest``, ``text``)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                parts = [text[a:a + CHUNK + OVERLAP] for a in range(0, max(len(text) - OVERLAP, 1), CHUNK)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([digest.as_py()] * len(parts)), pa.array(np.arange(len(parts), dtype=np.int32)), pa.array(parts, pa.string())],
                    names=["digest", "place", "text"])

    return texts.mapInArrow(cut, "digest STRING, place INT, text STRING")


def _starts(chunks: DataFrame, vocabulary: _Shared) -> DataFrame:
    """Where pieces start in the part that a chunk shares with the one before (``head``) and after it (``tail``)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = vocabulary.encoder().pieces
        for batch in batches:
            heads, tails = [], []
            for text in batch["text"].to_pylist():
                at = np.cumsum([0, *map(len, split(text))])
                heads.append(at[at < OVERLAP].tolist())
                tails.append((at[(at >= CHUNK) & (at <= len(text) - LOOKAHEAD)] - CHUNK).tolist())
            yield pa.RecordBatch.from_arrays([batch["digest"], batch["place"], *(pa.array(x, pa.list_(pa.int32())) for x in (heads, tails))],
                                             names=["digest", "place", "head", "tail"])

    return chunks.select("digest", "place", "text").mapInArrow(scan, "digest STRING, place INT, head ARRAY<INT>, tail ARRAY<INT>")


def _encode_parts(parts: DataFrame, vocabulary: _Shared) -> DataFrame:
    """``digest``, ``place`` and ``ids`` of (``digest``, ``place``, ``start``, ``end``, ``text``)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in batches:
            found = [encoder.encode_part(*row) for row in zip(*(batch[c].to_pylist() for c in ("text", "start", "end")))]
            yield pa.RecordBatch.from_arrays([batch["digest"], batch["place"], _numbers(found, pa.array([False] * len(found)))],
                                             names=["digest", "place", "ids"])

    return parts.select("digest", "place", "start", "end", "text").mapInArrow(encode, "digest STRING, place INT, ids ARRAY<INT>")


def _encode_long(texts: DataFrame, vocabulary: _Shared) -> DataFrame:
    """``digest`` and ``ids`` of long texts, each of which is encoded by many tasks."""
    chunks = _chunks(texts).repartition("digest", "place")
    inside = Window.partitionBy("digest").orderBy("place")
    joints = _starts(chunks, vocabulary).withColumn("start", F.when(F.col("place") == 0, 0).otherwise(
        F.array_min(F.array_intersect("head", F.lag("tail").over(inside)))))
    joints = joints.withColumn("end", F.lead("start").over(inside) + CHUNK) \
        .withColumn("joined", F.count_if(F.isnull("start")).over(Window.partitionBy("digest")) == 0).drop("head", "tail")
    parts = chunks.join(joints.where("joined"), ["digest", "place"])
    # A piece as long as the overlap may leave no place to join; such a text is encoded in one go.
    whole = texts.join(joints.where("not joined").select("digest").distinct(), "digest").select(
        "digest", F.lit(0).alias("place"), F.lit(0).alias("start"), F.lit(None).cast("int").alias("end"), "text")
    encoded = _encode_parts(parts, vocabulary).unionByName(_encode_parts(whole, vocabulary))
    return encoded.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("place", "ids"))).alias("parts")) \
        .select("digest", F.flatten("parts.ids").alias("ids"))


def encode_texts(docs: DataFrame, vocabulary: dict[bytes, int], text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns named in ``keep`` and ``ids``, the numbers of each text.

    They equal those of the vocabulary's own encoder without special tokens.  An
    empty text has no numbers, a null text null ``ids``.  Repeated rows stay.
    A column in ``keep`` may have any name but ``ids``.
    """
    if "ids" in keep:
        raise ValueError("a kept column is called ids")
    names, shared = list(keep), _Shared(uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast(vocabulary))
    # Kept columns go by number, so their names cannot clash with those used here.
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)], F.col(f"`{text}`").alias("text"))
    kept = rows.columns[:-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.encoder()
        for batch in batches:
            for a, b in slices(batch["text"], 1 << 20):
                part = batch.slice(a, b - a)
                found = encoder.encode([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], _numbers(found, part["text"].is_null())], names=[*kept, "ids"])

    fields = "".join(f"{c} {rows.schema[c].dataType.simpleString()}, " for c in kept)
    is_long = F.length("text") > CHUNK + OVERLAP
    short = rows.where(~F.coalesce(is_long, F.lit(False))).mapInArrow(encode, fields + "ids ARRAY<INT>")
    long = rows.where(is_long).withColumn("digest", F.sha2("text", 256))
    ids = _encode_long(long.select("digest", "text").dropDuplicates(["digest"]), shared)
    return short.unionByName(long.join(ids, "digest").select(*kept, "ids")).toDF(*names, "ids")


def decode_ids(encoded: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null for null.  Not every list of numbers is valid UTF-8."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    names = encoded.columns
    inner = encoded.toDF(*[f"c{i}" for i in range(len(names))])
    at = names.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        written = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            written[rank] = token
        written = pa.array(written, pa.large_binary())
        for whole in batches:
            for start in range(0, len(whole), DECODED):
                batch = whole.slice(start, DECODED)
                ids = batch.column(at)
                numbers = ids.flatten()
                lengths = np.array(pc.fill_null(ids.value_lengths(), 0))
                _, ends, data = written.take(numbers).buffers()
                ends = np.frombuffer(ends, np.int64)[np.concatenate([[0], np.cumsum(lengths)])] if len(numbers) else np.zeros(len(ids) + 1, np.int64)
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.tobytes()), data or pa.py_buffer(b"")])
                texts = pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.large_binary())).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    fields = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in inner.schema.fields)
    return inner.mapInArrow(decode, fields + "decoded BINARY").toDF(*names, "decoded")


def encoding_digests(decoded: DataFrame) -> DataFrame:
    """``doc_id``, number of tokens, and SHA-256 of the numbers, written in decimal with one blank between, and of the decoded bytes."""
    numbers = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(numbers, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
