"""Streaming jobs: final tables equal the batch results, across restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from stockflow.operators import coldroom as C
from stockflow.operators import movements as M
from stockflow.sources.tables import table_path
from stockflow.streaming import jobs
from stockflow.streaming.store import KeyedStore
from tests.oracle import assert_matches, normalise


def _split(base: str, table: str, folder: str, parts: int) -> list[str]:
    data = pq.read_table(table_path(base, table))
    size = -(-data.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    out = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
        out.append(path)
    return out


def _rows(df, cols=None):
    return normalise(df.select(*(cols or df.columns)).collect())


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_movement_stream_with_restart_matches_batch(spark, request, scratch, scale):
    base = request.getfixturevalue(scale)
    staged = os.path.join(scratch, "staged")
    files = _split(base, "warehouse_stockitemtransactions", staged, 6)
    source, out, ckpt = (os.path.join(scratch, d) for d in ("source", "out", "ckpt"))
    os.makedirs(source)
    # First run sees half the files, then stops; the rest arrive later.
    for f in files[:3]:
        shutil.copy2(f, source)
    jobs.ingest_movements(spark, source, out, ckpt, max_files=2)
    for f in files[3:]:
        shutil.copy2(f, source)
    res = jobs.ingest_movements(spark, source, out, ckpt, max_files=1)
    table = spark.read.parquet(table_path(base, "warehouse_stockitemtransactions"))
    current = M.current_versions(table)
    assert _rows(res["current"]) == _rows(current)
    assert _rows(res["item_net"]) == _rows(jobs.item_net_movements(current))
    assert _rows(res["daily_issues"]) == _rows(jobs.daily_item_issues(current))


def test_replayed_batch_changes_nothing(spark, scratch, sf0001):
    table = spark.read.parquet(table_path(sf0001, "warehouse_stockitemtransactions"))
    store = KeyedStore(spark, os.path.join(scratch, "s"), "StockItemTransactionID",
                       "LastEditedWhen")
    a, b = table.randomSplit([0.5, 0.5], seed=7)
    store.merge(b, 1)
    store.merge(a, 2)
    first = _rows(store.read())
    store.merge(a, 2)     # the same batch again, as after a restart
    store.merge(a)        # and once more as a new batch
    assert _rows(store.read()) == first == _rows(M.current_versions(table))


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder)
            for f in names if f.endswith(".parquet")}


def test_merge_writes_touched_buckets_only(spark, scratch):
    root = os.path.join(scratch, "s")
    store = KeyedStore(spark, root, "k", "edited", buckets=8)
    rows = spark.range(400).selectExpr("id AS k", "1 AS edited", "'first' AS text")
    assert store.read() is None
    store.merge(rows.limit(0))
    assert store.read().count() == 0
    store.merge(rows)
    before, where = _files(root), store.bucket_versions()
    assert len(where) == 8
    later = KeyedStore(spark, root, "k", "edited", buckets=5)  # a later run; the table keeps its eight buckets
    later.merge(spark.sql("SELECT 7L AS k, 2 AS edited, 'second' AS text"))
    changed = {b for b, v in later.bucket_versions().items() if v != where[b]}
    assert len(changed) == 1
    assert len(_files(root).keys() - before.keys()) == 1
    assert before.items() <= _files(root).items()  # what another run wrote is neither changed nor removed
    assert {tuple(r) for r in later.read().collect()} == {(k, 1, "first") for k in range(400) if k != 7} | {(7, 2, "second")}


def test_table_without_buckets_is_not_taken_for_an_empty_one(spark, scratch):
    spark.range(3).selectExpr("id AS k", "1 AS edited").write.parquet(os.path.join(scratch, "v=000000000001"))
    store = KeyedStore(spark, scratch, "k", "edited")
    with pytest.raises(ValueError, match="without buckets"):
        store.merge(spark.range(3).selectExpr("id AS k", "2 AS edited"))


def test_replaced_versions_are_removed(spark, scratch):
    store = KeyedStore(spark, os.path.join(scratch, "s"), "k", "edited", buckets=2)
    for i in range(1, 6):
        store.merge(spark.range(50).selectExpr("id AS k", f"{i} AS edited"))
    assert store.versions() == [4, 5]  # the last but one is kept for a replay of the last
    store.merge(spark.range(50).selectExpr("id AS k", "9 AS edited"), 5)
    assert {tuple(r) for r in store.read().collect()} == {(k, 9) for k in range(50)}


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_reading_streams_match_batch(spark, request, scratch, scale):
    base = request.getfixturevalue(scale)
    source = os.path.join(scratch, "source")
    _split(base, "warehouse_coldroomtemperatures", source, 5)
    table = spark.read.parquet(table_path(base, "warehouse_coldroomtemperatures"))
    dedup = jobs.dedup_readings(spark, source, os.path.join(scratch, "o1"),
                                os.path.join(scratch, "c1"), max_files=2)
    assert _rows(dedup) == _rows(C.unique_readings(table))
    hourly = jobs.hourly_reading_stats(spark, source, os.path.join(scratch, "o2"),
                                       os.path.join(scratch, "c2"), max_files=1)
    assert _rows(hourly) == _rows(C.hourly_stats(C.unique_readings(table)))


@pytest.mark.parametrize("scale,step", [("sf0001", 5), ("odd", 1), ("sf0001", 2)])
def test_alerts_survive_stops_and_late_readings(spark, request, scratch, scale, step):
    base = request.getfixturevalue(scale)
    files = _split(base, "warehouse_coldroomtemperatures", os.path.join(scratch, "staged"), 6)
    source, out, ckpt = (os.path.join(scratch, d) for d in ("source", "out", "ckpt"))
    os.makedirs(source)
    order = [files[i * step % 7 - 1] for i in range(1, 7)]  # steps of 2 and 5 deliver early readings after later ones
    for part in (order[:2], order[2:5], order[5:] + order[:1]):  # the first file comes twice
        for i, f in enumerate(part):
            shutil.copy2(f, os.path.join(source, f"{len(os.listdir(source)):03d}-{os.path.basename(f)}"))
        got = jobs.excursion_alerts(spark, source, out, ckpt, max_files=2)
    assert_matches(got, base, C.COLD_ROOM_EXCURSION_ALERTS_SQL)
    assert got.count() > 0


def test_a_replaced_table_holds_nothing_older(spark, scratch):
    store = KeyedStore(spark, os.path.join(scratch, "s"), "k", "edited", buckets=8)
    store.merge(spark.range(50).selectExpr("id AS k", "1 AS edited"), 1)
    for _ in range(2):  # the second time as after a restart
        store.replace(spark.range(1).selectExpr("id AS k", "2 AS edited"), 2)
        assert [tuple(r) for r in store.read().collect()] == [(0, 2)]  # also where the new rows leave a bucket empty
    assert store.read(before=2).count() == 50
    store.merge(spark.range(7, 9).selectExpr("id AS k", "3 AS edited"), 3)
    assert {tuple(r) for r in store.read().collect()} == {(0, 2), (7, 3), (8, 3)}


def test_more_arrivals_get_more_buckets(spark, scratch, monkeypatch):
    source = os.path.join(scratch, "source")
    spark.range(20000).write.parquet(source)
    assert jobs._buckets_for(spark, source) == 16
    monkeypatch.setattr(jobs, "BUCKET_BYTES", 1000)
    assert jobs._buckets_for(spark, source) > 16
