"""Repeated passages found with a sparse suffix array.

A full suffix array sorts the text from every word on.  Here only some places
keep their suffix: the smallest hash of a few words among all those of any
``words`` words in a row.  The choice depends on the words alone, so two copies of
a long enough passage keep the same places.  Places with the same few words are
sorted twice, by the words ahead and by the words behind, each time over the whole
table.  No other place has more words in common with one, on that side, than its
neighbours there.  So the two numbers bound the passages that can be repeated
around a place, and only those are looked up, whole, by their hash.

Passages are looked up near the smallest hash of a few words in them.  Neighbouring
passages mostly have it in common, so they travel as one row and are joined again on the spot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.spans import identified, merged, remove_spans, same_document, with_first
from stockflow.llm.words import range_hashes, runs_of, slices, text_bytes, word_hashes, word_spans
from stockflow.session import cut_lineage

WORDS = 50   # shortest passage that counts
GRAM = 8     # words that a kept place is chosen by
SUFFIX = "doc_id BIGINT, text_hash BIGINT, at INT, back BOOLEAN, gram BIGINT, context BINARY"


def kept_places(hashes: np.ndarray, counts: np.ndarray, words: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and hash of the places that keep their suffix."""
    grams, width = runs_of(hashes, gram), words - gram + 1
    rows = np.repeat(np.arange(len(counts)), counts)
    chosen, step = [], 1 << 18
    for a in range(0, max(len(grams) - width + 1, 0), step):
        part = grams[a:a + step + width - 1]
        windows = np.lib.stride_tricks.sliding_window_view(part, width)
        first = np.arange(a, a + len(windows))
        whole = rows[first] == rows[first + words - 1]
        chosen.append(np.unique((first + windows.argmin(axis=1))[whole]))
    at = np.unique(np.concatenate(chosen)) if chosen else np.zeros(0, np.int64)
    return rows[at], at - np.concatenate([[0], np.cumsum(counts)])[rows[at]], grams[at]


def _places(docs: DataFrame, words: int, gram: int) -> DataFrame:
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                data, bounds = text_bytes(part["text"])
                begin, end, counts = word_spans(data, bounds)
                row, at, key = kept_places(word_hashes(data, begin, end), counts, words, gram)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), part["text_hash"].take(pa.array(row)),
                     pa.array(at.astype(np.int32)), pa.array(key.view(np.int64))], names=["doc_id", "text_hash", "at", "gram"])

    return docs.mapInArrow(places, "doc_id BIGINT, text_hash BIGINT, at INT, gram BIGINT")


def _listed(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Row and value of everything in a column of lists."""
    return np.repeat(np.arange(len(column)), np.array(column.value_lengths())), column.flatten()


def _with_context(docs: DataFrame, words: int, gram: int) -> DataFrame:
    """Two rows for each place in ``places``: one with the words ahead, one (``back``) with those behind.

    One byte stands for a word.  Different words may share it, and a context may
    run on into the next text; both can only make places look more alike.
    """
    width = words - gram

    def context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], 1 << 20):
                part = batch.slice(a, b - a)
                data, bounds = text_bytes(part["text"])
                begin, end, counts = word_spans(data, bounds)
                hashes = word_hashes(data, begin, end)
                row, at = _listed(part["places"])
                word = np.array(at) + (np.cumsum(counts) - counts)[row]
                none = np.zeros(width, np.uint8)
                around = np.lib.stride_tricks.sliding_window_view(
                    np.concatenate([none, (hashes >> np.uint64(56)).astype(np.uint8), none]), width)
                key = pa.array(runs_of(hashes, gram).view(np.int64)[word])
                for back, codes in ((False, around[word + width + gram]), (True, around[word][:, ::-1])):
                    ends = np.arange(len(word) + 1, dtype=np.int32) * width
                    codes = pa.Array.from_buffers(pa.binary(), len(word), [None, pa.py_buffer(ends), pa.py_buffer(codes.tobytes())])
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array(row)), part["text_hash"].take(pa.array(row)), at,
                         pa.array(np.full(len(word), back)), key, codes],
                        names=["doc_id", "text_hash", "at", "back", "gram", "context"])

    return docs.mapInArrow(context, SUFFIX)


def _alike(sorted_places: DataFrame) -> DataFrame:
    """``common``: how many words of its context a place shares with a neighbour.

    Places that share none are left out, others may come twice.  The last row of
    a batch is compared again with the next batch.  The first and last row of a
    partition also come back with their context and a null ``common``, to be
    compared across partitions.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: pa.Table, common: np.ndarray | None = None) -> pa.RecordBatch:
            if common is not None:  # the contexts have done their work
                rows = rows.set_column(5, "context", pa.nulls(len(rows), pa.binary()))
            rows = rows.append_column("common", pa.nulls(len(rows), pa.int32()) if common is None else pa.array(common, pa.int32()))
            return rows.combine_chunks().to_batches()[0]

        last = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            if last is None:
                yield result(rows.slice(0, 1))
            else:
                rows = pa.concat_tables([last, rows])
            codes = np.frombuffer(b"".join(rows["context"].to_pylist()), np.uint8).reshape(len(rows), -1)
            back, gram = np.array(rows["back"]), np.array(rows["gram"])
            differ = np.concatenate([codes[1:] != codes[:-1], np.ones((len(rows) - 1, 1), bool)], axis=1)
            same = np.where((gram[1:] == gram[:-1]) & (back[1:] == back[:-1]), differ.argmax(axis=1), 0)
            common = np.maximum(np.append(same, 0), np.append(0, same))
            if common.any():
                yield result(rows.filter(pa.array(common > 0)), common[common > 0])
            last = rows.slice(len(rows) - 1)
        if last is not None:
            yield result(last)

    return sorted_places.mapInArrow(compare, f"{SUFFIX}, common INT")


def _windows(docs: DataFrame, words: int, gram: int) -> DataFrame:
    """Every range of ``words`` words that the neighbours in ``alike`` leave possible.

    Ranges that begin at ``start`` and at the words after it are one row, with their
    hashes in ``runs``, as long as ``gram``, the smallest hash of a few words in them, is the same.
    """
    width = words - gram + 1

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                data, bounds = text_bytes(part["text"])
                begin, end, counts = word_spans(data, bounds)
                hashes, ends = word_hashes(data, begin, end), np.cumsum(counts)
                row, alike = _listed(part["alike"])
                at, back, common = (np.array(alike.field(i)) for i in range(3))
                at = at + (ends - counts)[row]
                ahead, behind = np.full(len(hashes), gram), np.zeros(len(hashes), np.int64)
                np.maximum.at(ahead, at[~back], common[~back] + gram)
                np.maximum.at(behind, at[back], common[back])
                first = np.maximum(at - behind[at], (ends - counts)[row])
                stop = np.minimum(at + ahead[at], ends[row]) - words + 1
                opened = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(opened, first[first < stop], 1)
                np.add.at(opened, stop[first < stop], -1)
                start = np.flatnonzero(np.cumsum(opened))
                if not len(start):
                    continue
                grams = np.lib.stride_tricks.sliding_window_view(runs_of(hashes, gram), width)
                least = np.concatenate([grams[start[i:i + (1 << 18)]].min(axis=1) for i in range(0, len(start), 1 << 18)])
                row = np.searchsorted(ends, start, side="right")
                apart = (np.diff(start) != 1) | (np.diff(row) != 0) | (least[1:] != least[:-1])
                head = np.concatenate([[0], np.flatnonzero(apart) + 1])
                runs = pa.array(range_hashes(hashes, start, start + words).view(np.int64))
                row, own = row[head], (start - (ends - counts)[row])[head]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), part["text_hash"].take(pa.array(row)), pa.array(own.astype(np.int32)),
                     pa.array(least[head].view(np.int64)), pa.ListArray.from_arrays(pa.array(np.append(head, len(start)).astype(np.int32)), runs)],
                    names=["doc_id", "text_hash", "start", "gram", "runs"])

    return docs.mapInArrow(windows, "doc_id BIGINT, text_hash BIGINT, start INT, gram BIGINT, runs ARRAY<BIGINT>")


def _repeated(windows: DataFrame, words: int) -> DataFrame:
    """The ranges in ``windows`` that an earlier place holds too, joined."""
    each = windows.repartition("gram").select("doc_id", "text_hash", "start", "gram", F.posexplode("runs").alias("offset", "run")) \
        .select("doc_id", "text_hash", "gram", "run", (F.col("start") + F.col("offset")).alias("start"))
    later = with_first(each, "gram", "run").withColumn("end", F.col("start") + words)
    return merged(merged(later, "gram").drop("gram"))


def repeated_passages(docs: DataFrame, words: int = WORDS, gram: int = GRAM,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Ranges of at least ``words`` words that stand in an earlier place as well.

    Returns ``doc_id``, ``text_hash``, ``start``, ``end`` and
    ``earlier_doc_id``, a document that holds (part of) the range.  Earlier
    means a smaller id (null last), then an earlier word, so the first occurrence
    of a passage is never reported.  Words are compared without regard to case
    in A-Z and to the blanks between them.  Null, empty and shorter texts hold
    no passage.  Rows that repeat an id and its text are one document.
    """
    source = identified(docs, doc_id, text)
    places = cut_lineage(_places(source, words, gram))
    repeated = places.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    wanted = places.join(repeated, "gram").groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("places"))
    held = source.join(wanted, same_document(source, wanted)).select(source["doc_id"], source["text_hash"], "text", "places")
    order = ["back", "gram", "context", "doc_id", "text_hash", "at"]
    found = cut_lineage(_alike(_with_context(held, words, gram).orderBy(*order)))
    edges = found.where("common is null").drop("common")
    across = _alike(edges.coalesce(1).sortWithinPartitions(*order))  # two rows from each partition at most
    alike = found.unionByName(across).where("common is not null") \
        .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("at", "back", "common")).alias("alike"))
    open_docs = source.join(alike, same_document(source, alike)).select(source["doc_id"], source["text_hash"], "text", "alike")
    return _repeated(_windows(open_docs, words, gram), words)


def drop_repeated_passages(docs: DataFrame, words: int = WORDS, gram: int = GRAM,
                           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the ranges that ``repeated_passages`` finds."""
    return remove_spans(docs, repeated_passages(docs, words, gram, doc_id, text), doc_id, text)
