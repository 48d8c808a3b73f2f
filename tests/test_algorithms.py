"""The distributed building blocks against plain Python on random rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stockflow.operators.ranking import global_positions
from stockflow.operators.sequence import sequence_balances


def _rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        day = None if rng.random() < 0.1 else dt.date(2016, 6, 1) + dt.timedelta(days=rng.randint(0, 6))
        rows.append((rng.choice([1, 2, 3, 4, 5, 5, 5, 5]), day, rng.randint(0, 2),
                     rng.choice([None, rng.randint(1, 30)]), rng.randint(1, 5), rng.randint(-50, 50)))
    rows += rows[:20]  # exact repeats
    return rows


ORDER = ["day", "kind", "order_id", "line", "qty"]


def _key(r):
    return tuple((v is not None, v) for v in (r[1], r[2], r[3], r[4], r[5]))


@pytest.mark.parametrize("seed,partitions", [(1, "1"), (2, "3"), (3, "8")])
def test_chunked_balances_match_a_sequential_walk(spark, seed, partitions):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "item long, day date, kind int, order_id long, line int, qty int") \
        .withColumn("_dated", F.col("day").isNotNull())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        out = sequence_balances(df, "item", ["_dated", "day", "kind"], ORDER, "qty",
                                previous_col="prev", running_col="run",
                                entity_totals={"n": F.lit(1)}).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want = []
    for item in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == item), key=_key)
        last, total = 0, 0
        for r in mine:
            total += r[5]
            want.append((r, r[5] + last, total, len(mine)))
            last = r[5]
    got = sorted((((r.item, r.day, r.kind, r.order_id, r.line, r.qty), r.prev, r.run, r.n)
                  for r in out), key=repr)
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("partitions", ["1", "4", "16"])
def test_global_positions_match_sorting(spark, partitions):
    rng = random.Random(11)
    rows = [(i, rng.randint(0, 20), rng.randint(-5, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, score int, w int")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        out = global_positions(df, [F.col("score").desc(), F.col("id").asc()], value="w",
                               position_col="p", running_col="r", total_col="n",
                               total_sum_col="s").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    running, want = 0, {}
    for p, r in enumerate(ordered, start=1):
        running += r[2]
        want[r[0]] = (p, running, len(rows), sum(x[2] for x in rows))
    assert {r.id: (r.p, r.r, r.n, r.s) for r in out} == want
