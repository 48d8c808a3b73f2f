"""From raw documents to training sequences, in five stages.

Each stage is a function of ``(spark, docs, base)``.  Its result is written as
Parquet and read back as the next stage's ``docs``; all but the last return the
columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm import jaccard, mixing, pieces, quality, suffixes
from stockflow.session import scratch_path
from stockflow.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 % or more."""
    return jaccard.keep_first(docs)


def drop_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one holds."""
    left = suffixes.drop_repeated_passages(docs)
    return left.withColumn("n_chars", F.length("text").cast(left.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in training order, as often as the mix of sources uses them."""
    return mixing.training_order(mixing.assign_positions(docs)).select(*docs.columns)


def in_file_order(docs: DataFrame) -> DataFrame:
    """Add ``position``: the place of each row of a table that Spark wrote in order.

    Spark numbers the files it writes, but reads them again in another order.
    """
    name = F.col("_metadata.file_name")
    number = [F.regexp_extract(name, pattern, 1).try_cast("bigint") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    files = docs.groupBy(name.alias("file"), number[0].alias("part"), number[1].alias("piece")).count()
    earlier = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))  # one row for each file
    placed = docs.select("*", name.alias("file"), F.col("_metadata.row_index").alias("row_index"))
    return placed.join(F.broadcast(files), "file").withColumn("position", F.col("before") + F.col("row_index")) \
        .select(*docs.columns, "position")


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Piece numbers of each document, its two next best segmentations and its ``position`` in training order, from 0 on."""
    return pieces.encode_texts(in_file_order(docs), pieces.load_vocabulary(), n_best=3, keep=("doc_id", "source", "position"))


STAGES = [
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_passages),
    ("source mix", mix_sources),
    ("piece numbers", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of a folder; what lies between goes to the shared folder."""
    docs, folder = read_table(spark, base, "documents"), scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
