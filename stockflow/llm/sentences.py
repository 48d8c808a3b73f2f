"""Repeated passages found by hashing every run of neighbouring sentences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockflow.llm.spans import identified, remove_spans, repeated_runs
from stockflow.llm.suffixes import kept_places
from stockflow.llm.words import range_hashes, slices, text_bytes, word_hashes, word_spans

SENTENCES = 2
WORDS = 30   # short sentences make longer runs, as few words are soon repeated by chance
GRAM = 4     # words that decide where a long sentence is cut
_ENDS = np.zeros(256, bool)
_ENDS[np.frombuffer(b".!?", np.uint8)] = True
_CLOSES = np.zeros(256, bool)
_CLOSES[np.frombuffer(b"\"')]}", np.uint8)] = True


def sentence_runs(texts: pa.Array, sentences: int, words: int) -> tuple[np.ndarray, ...]:
    """Row, first word, end word and number of the runs of sentences that begin or end with each sentence.

    A run has ``sentences`` sentences, or more if they have less than ``words`` words.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?`` (a closing
    quote or bracket may follow), or at the end of a line.  Where ``words`` words
    follow each other without such an end, the words themselves decide where to
    cut, so copies are cut alike.
    """
    data, bounds = text_bytes(texts)
    begin, end, counts = word_spans(data, bounds)
    if not len(begin):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    rows = np.repeat(np.arange(len(counts)), counts)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    last = data[end - 1]
    stops = _ENDS[last] | (_CLOSES[last] & _ENDS[data[np.maximum(end - 2, 0)]] & (end - begin > 1))
    stops[:-1] |= (lines[begin[1:]] > lines[end[:-1]]) | (rows[1:] != rows[:-1])
    stops[-1] = True
    hashes, ends = word_hashes(data, begin, end), np.flatnonzero(stops) + 1
    sentence, at, _ = kept_places(hashes, np.diff(ends, prepend=0), words, min(GRAM, words))
    stops[(np.concatenate([[0], ends])[sentence] + at - 1)[at > 0]] = True
    ends = np.flatnonzero(stops) + 1
    starts = np.concatenate([[0], ends[:-1]])
    # From each sentence on, and up to each, the fewest sentences that are enough and hold enough words.
    each = np.arange(len(starts))
    final = np.maximum(each + sentences - 1, np.searchsorted(ends, starts + words))
    first = np.minimum(each - sentences + 1, np.searchsorted(starts, ends - words, side="right") - 1)
    first, final = np.concatenate([each, first]), np.concatenate([final, each])
    inside = (first >= 0) & (final < len(ends))
    start, end_word = starts[first[inside]], ends[final[inside]]
    whole = rows[start] == rows[end_word - 1]
    start, end_word = np.unique([start[whole], end_word[whole]], axis=1)
    row = rows[start]
    offset = np.concatenate([[0], np.cumsum(counts)])[row]
    return row, start - offset, end_word - offset, range_hashes(hashes, start, end_word)


def repeated_sentences(docs: DataFrame, sentences: int = SENTENCES, words: int = WORDS,
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Ranges of words in runs of sentences that stand in an earlier place as well.

    A run has ``sentences`` sentences, or more until it has ``words`` words.

    Returns ``doc_id``, ``text_hash``, ``start``, ``end`` and
    ``earlier_doc_id``, where the first such run stands.  Earlier means a smaller
    id (null last), then an earlier place.  Null and empty texts and those
    too short for a run are left alone.  Rows that repeat an id and its text are
    one document.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                row, start, end, run = sentence_runs(part["text"], sentences, words)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), part["text_hash"].take(pa.array(row)), pa.array(start.astype(np.int32)),
                     pa.array(end.astype(np.int32)), pa.array(run.view(np.int64))], names=["doc_id", "text_hash", "start", "end", "run"])

    runs = identified(docs, doc_id, text).mapInArrow(hashed, "doc_id BIGINT, text_hash BIGINT, start INT, end INT, run BIGINT")
    return repeated_runs(runs)


def drop_repeated_sentences(docs: DataFrame, sentences: int = SENTENCES, words: int = WORDS,
                            doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the sentences that ``repeated_sentences`` finds."""
    return remove_spans(docs, repeated_sentences(docs, sentences, words, doc_id, text), doc_id, text)
