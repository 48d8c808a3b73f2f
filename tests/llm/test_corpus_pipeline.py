"""The corpus pipeline keeps the training order up to its result."""

from __future__ import annotations

import corpus_pipeline


def test_encoded_documents_know_their_place(spark, scratch):
    # Files of very different sizes, which Spark does not read in the order of their names.
    docs = spark.range(900).selectExpr("id doc_id", "repeat(concat('word', id, ' '), int(1 + id * id / 900)) text", "'a' source")
    docs.repartitionByRange(9, "doc_id").sortWithinPartitions("doc_id").write.option("maxRecordsPerFile", 40).parquet(f"{scratch}/docs")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch}/docs"), "")
    assert encoded.where("size(alternatives) = 2").count() == 900
    rows = encoded.select("doc_id", "position").collect()
    assert [r.doc_id for r in rows] != list(range(900))
    assert all(r.position == r.doc_id for r in rows) and len(rows) == 900
