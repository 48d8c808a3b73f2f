"""Ranges of words inside documents: joined where they touch, and cut out of the texts.

A range names its document by ``doc_id`` and ``text_hash`` and runs from word
``start`` up to, not including, word ``end``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.words import text_bytes, word_spans


def identified(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Only ``doc_id``, ``text_hash`` and ``text`` of each row."""
    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))


def same_document(a: DataFrame, b: DataFrame) -> Column:
    return (a["text_hash"] == b["text_hash"]) & a["doc_id"].eqNullSafe(b["doc_id"])


def merged(spans: DataFrame, *apart: str) -> DataFrame:
    """Join ranges of a document that overlap or touch; ``earlier_doc_id`` is the smallest named by a part.

    Ranges that differ in the columns ``apart`` are not joined.
    """
    document = [*apart, "doc_id", "text_hash"]
    inside = Window.partitionBy(*document).orderBy("start", "end")
    before = F.max("end").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.coalesce((F.col("start") > before).cast("int"), F.lit(1)))
    return opened.withColumn("range", F.sum("opens").over(inside.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*document, "range").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.min("earlier_doc_id").alias("earlier_doc_id")).drop("range")


def with_first(runs: DataFrame, *same: str) -> DataFrame:
    """Places for which an earlier one has equal columns ``same``, with the first one's ``earlier_doc_id``.

    Earlier is meant as in :func:`repeated_runs`.
    """
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "start")
    return runs.withColumn("first", F.min(place).over(Window.partitionBy(*same))).where(place > F.col("first")) \
        .withColumn("earlier_doc_id", F.col("first.doc_id")).drop("first")


def repeated_runs(runs: DataFrame) -> DataFrame:
    """Ranges whose hash ``run`` also belongs to an earlier range, joined; ``earlier_doc_id`` has the first one.

    Earlier means a smaller id (null last), then an earlier place.
    """
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "start")
    firsts = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last") \
        .select("run", "first")
    later = runs.join(firsts, "run").where(place > F.col("first"))
    return merged(later.select("doc_id", "text_hash", "start", "end", F.col("first.doc_id").alias("earlier_doc_id")))


def _without(text: str | None, starts: list[int] | None, ends: list[int] | None) -> str | None:
    if text is None or not starts:
        return text
    data, bounds = text_bytes(pa.array([text]))
    begin, _, _ = word_spans(data, bounds)
    edges, kept, at = np.append(begin, len(data)), [], 0
    for a, b in sorted(zip(starts, ends)):
        kept.append(data[at:max(edges[a], at)].tobytes())
        at = max(edges[b], at)
    return b"".join([*kept, data[at:].tobytes()]).decode()


def remove_spans(docs: DataFrame, spans: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words in ``spans``; all its columns stay.

    Blanks before a removed range stay and those after it go.  A document of which
    no word is left goes as well; one that had none to begin with stays.
    """
    names = docs.columns
    inner = docs.toDF(*[f"c{i}" for i in range(len(names))])
    body, key = inner.columns[names.index(text)], inner.columns[names.index(doc_id)]
    cuts = spans.groupBy("doc_id", "text_hash").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    joined = inner.withColumn("text_hash", F.xxhash64(body)).withColumn("doc_id", F.col(key).cast("bigint"))
    joined = joined.join(cuts, same_document(joined, cuts), "left").select(*inner.columns, "starts", "ends")
    place = inner.columns.index(body)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            if batch["starts"].null_count < len(batch):
                texts = [_without(*row) for row in zip(columns[place].to_pylist(), batch["starts"].to_pylist(), batch["ends"].to_pylist())]
                columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    left = joined.mapInArrow(cut, joined.schema).where(F.col("starts").isNull() | F.col(body).rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*inner.columns).toDF(*names)
