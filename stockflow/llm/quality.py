"""Quality rules: word statistics and compression bands.

Natural prose compresses by a factor that depends little on its subject and a
lot on its length.  Text that repeats itself compresses far better, and random
characters (keys, encoded binaries) hardly at all.  Each document is
compressed as a whole and again in fixed chunks and larger blocks; a ratio outside
the band for that many bytes rejects the document, so a long document cannot hide
a repetitive or random part, and length alone never rejects one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from stockflow.llm.words import mix, runs_of, slices, text_bytes, word_hashes, word_spans

# (bytes up to, smallest ratio, largest ratio) of acceptable text at level 3.
BANDS = (
    (250, 1.10, 2.15),
    (500, 1.27, 2.10),
    (1000, 1.33, 2.12),
    (2000, 1.58, 2.27),
    (4000, 1.73, 2.33),
    (8000, 1.75, 2.43),
    (16000, 1.75, 2.52),
    (32000, 1.75, 2.65),
    (128000, 1.75, 2.80),
    (512000, 1.75, 2.95),
    (float("inf"), 1.75, 3.20),  # the packer looks back 2 MB, so clean text levels off below 3
)
CHUNK = 4096
CHUNK_SLACK = 1.10  # a chunk may lie this factor outside its band
BLOCK = 16384       # longer texts are also judged by blocks, within the band of that size
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True
_BLANKS = " \t\n\v\f\r"

FIELDS = [pa.field("n_words", pa.int64()), pa.field("word_chars", pa.int64()),
          pa.field("n_symbols", pa.int64()), pa.field("n_dup_lines", pa.int64()),
          pa.field("n_repeat_words", pa.int64()), pa.field("base_failed", pa.bool_()),
          pa.field("ratio", pa.float64()), pa.field("max_chunk_ratio", pa.float64()),
          pa.field("min_chunk_ratio", pa.float64()), pa.field("kept", pa.bool_())]
STAT_COLUMNS = ("n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
                "n_repeat_words BIGINT, base_failed BOOLEAN, ratio DOUBLE, max_chunk_ratio DOUBLE, "
                "min_chunk_ratio DOUBLE, kept BOOLEAN")


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def _repeat_words(hashes: np.ndarray, counts: np.ndarray, k: int = 3) -> np.ndarray:
    """Words of each row inside a window of ``k`` words that its row holds more than once."""
    rows = np.repeat(np.arange(len(counts)), counts)
    runs = runs_of(hashes, k)
    if not len(runs):
        return np.zeros(len(counts), np.int64)
    at = np.flatnonzero(rows[:len(runs)] == rows[k - 1:])
    keyed = mix(runs[at] + rows[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keyed)
    same = keyed[order][1:] == keyed[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(hashes), bool)
    for i in range(k):
        covered[at[again] + i] = True
    return np.bincount(rows[covered], minlength=len(counts)).astype(np.int64)


def _dup_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def band(size: int, bands: Sequence[tuple[float, float, float]]) -> tuple[float, float]:
    """The smallest and largest acceptable ratio of ``size`` bytes."""
    return next((low, high) for upto, low, high in bands if size <= upto)


def _chunk_ratios(data: bytes, packer: zstandard.ZstdCompressor, chunk: int) -> list[float]:
    """Ratios of the chunks of a text that is longer than one; they cover all of it."""
    starts = [*range(0, len(data) - chunk, chunk), len(data) - chunk] if len(data) > chunk else []
    return [chunk / len(packer.compress(data[i:i + chunk])) for i in starts]


def compression(data: bytes, packer: zstandard.ZstdCompressor,
                bands: Sequence[tuple[float, float, float]] = BANDS,
                chunk: int = CHUNK, slack: float = CHUNK_SLACK) -> tuple[float, float, float, bool]:
    """Ratio of the whole, largest and smallest ratio of its chunks, and whether all lie in their bands.

    The last chunk ends where the text does, so it may overlap the one before.  A
    text that is no longer than a chunk is judged as a whole only.
    """
    if not data:
        return 0.0, 0.0, 0.0, False
    whole = len(data) / len(packer.compress(data))
    low, high = band(len(data), bands)
    parts = _chunk_ratios(data, packer, chunk) or [whole]
    good = low <= whole <= high
    if len(data) > chunk:
        low, high = band(chunk, bands)
        good = good and min(parts) >= low / slack and max(parts) <= high * slack
    if good and len(data) > BLOCK:
        low, high = band(BLOCK, bands)
        good = all(low <= ratio <= high for ratio in _chunk_ratios(data, packer, BLOCK))
    return whole, max(parts), min(parts), good


def _judge(texts: pa.Array, bands, chunk: int, slack: float) -> list[pa.Array]:
    data, bounds = text_bytes(texts)
    begin, end, counts = word_spans(data, bounds)
    hashes = word_hashes(data, begin, end, lower=False)
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    chars = np.zeros(len(begin) + 1, np.int64)
    np.cumsum(points[end] - points[begin], out=chars[1:])
    ends = np.concatenate([[0], np.cumsum(counts)])
    word_chars = np.diff(chars[ends])
    repeats = _repeat_words(hashes, counts)
    failed = (counts < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * counts)
    packer = zstandard.ZstdCompressor(level=3)
    ratios = [compression(data[a:b].tobytes(), packer, bands, chunk, slack)
              for a, b in zip(bounds[:-1], bounds[1:])]
    whole, most, least, good = (np.array(x) for x in zip(*ratios))
    lines = np.array([_dup_lines(t) if t else 0 for t in texts.to_pylist()], np.int64)
    return [pa.array(x) for x in (counts.astype(np.int64), word_chars, _per_row(_SYMBOLS[data], bounds).astype(np.int64),
                                  lines, repeats, failed, whole.astype(float), most.astype(float),
                                  least.astype(float), good.astype(bool) & ~failed)]


def quality_statistics(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",),
                       bands: Sequence[tuple[float, float, float]] = BANDS,
                       chunk: int = CHUNK, slack: float = CHUNK_SLACK) -> DataFrame:
    """Word statistics, compression ratios and the verdict ``kept`` for every row.

    The columns named in ``keep`` pass through.  Null and empty texts have
    no words, ratio 0 and are not kept.  Every row is judged by itself, so
    repeated rows get equal results and an empty table gives an empty result.
    """
    keep = list(keep)
    source = docs.select(*keep, docs[text].alias("__text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]), STAT_COLUMNS])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep))
            for a, b in slices(texts):
                part = batch.slice(a, b - a)
                stats = _judge(part.column(len(keep)), bands, chunk, slack)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)], *stats],
                    schema=pa.schema([*list(batch.schema)[:len(keep)], *FIELDS]))

    return source.mapInArrow(judged, schema)


def keep_good(docs: DataFrame, text: str = "text", **limits) -> DataFrame:
    """The rows of ``docs`` that pass every quality rule, with their own columns only."""
    inner = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    judged = quality_statistics(inner, inner.columns[docs.columns.index(text)], inner.columns, **limits)
    return judged.where("kept").select(*inner.columns).toDF(*docs.columns)
