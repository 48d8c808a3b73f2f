"""Substitutes: a brute-force comparison, and held-out purchases against popularity."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from stockflow.operators.substitutes import item_substitutes
from stockflow.plans import inventory

KINDS = ("mug", "lamp", "jar", "rug")


def shop(spark, seed):
    """Made-up sales: each customer favours one kind of item and one colour; item 0 to 5 sell well to all."""
    draw = random.Random(seed)
    names = {i: f"{draw.choice(['Red', 'Blue'])} {KINDS[i % 4]} {i}" for i in range(40)}
    sales = set()
    for c in range(150):
        kind, colour = draw.choice(KINDS), draw.choice(["Red", "Blue"])
        likes = [i for i in names if kind in names[i] and colour in names[i]]
        sales |= {(c, i) for i in draw.sample(likes, min(3, len(likes)))} | {(c, draw.randrange(6)), (c, draw.randrange(40))}
    return names, sorted(sales)


def tables(spark, names, sales):
    items = spark.createDataFrame(list(names.items()), "StockItemID BIGINT, StockItemName STRING")
    held = spark.createDataFrame([(i, 0 if i == 39 else 5) for i in names], "StockItemID BIGINT, QuantityOnHand INT")
    lines = spark.createDataFrame([(n, i) for n, (_, i) in enumerate(sales)] * 2, "OrderID BIGINT, StockItemID BIGINT")
    heads = spark.createDataFrame([(n, c) for n, (c, _) in enumerate(sales)], "OrderID BIGINT, CustomerID BIGINT")
    return held, items, lines, heads


def test_equals_brute_force(spark):
    names, sales = shop(spark, 1)
    short = spark.createDataFrame([(8,), (9,), (9,)], "StockItemID BIGINT")
    words = {i: {w for w in re.split("[^a-z]+", n.lower()) if len(w) > 2} for i, n in names.items()}
    common = Counter(w for ws in words.values() for w in ws)
    traits, size = defaultdict(set), Counter()
    for c, i in sales:
        for w in words[i]:
            traits[i].add((c, w))
            size[c, w] += 1

    def weigh(pairs):
        return sum(1 / math.log1p(common[w]) / math.log1p(size[c, w]) for c, w in pairs)
    expected = set()
    for a in (8, 9):
        scores = [(-round(weigh(traits[a] & traits[b]) / math.sqrt(weigh(traits[a]) * weigh(traits[b])), 6), b)
                  for b in names if b not in (8, 9, 39) and traits[a] & traits[b]]
        expected |= {(a, n, b, -s, len({c for c, _ in traits[a] & traits[b]}), 5) for n, (s, b) in enumerate(sorted(scores)[:5], 1)}
    got = item_substitutes(short, *tables(spark, names, sales)).collect()
    assert {(r[0], r[1], r[2], round(r[3], 6), r[4], r[5]) for r in got} == expected


def test_large_buyers_are_matched_by_kind(spark):
    names, sales = shop(spark, 3)
    sales = sorted({*sales, *((500, i) for i in names), *((501, i) for i in names if i % 3)})  # two made-up customers who buy nearly all
    short = spark.createDataFrame([(i,) for i in (2, 8, 9, 33)], "StockItemID BIGINT")
    one_by_one, by_kind, mixed = (sorted(map(tuple, item_substitutes(short, *tables(spark, names, sales), crowd=n).collect())) for n in (10**6, 0, 6))
    assert len(one_by_one) == 20 and one_by_one == by_kind == mixed


def test_held_out_purchases_are_found_better_than_by_popularity(spark):
    names, sales = shop(spark, 2)
    hidden = set(random.Random(5).sample(sales, len(sales) // 5))
    seen = [s for s in sales if s not in hidden]
    short = [i for i in names if i >= 6 and i % 3 == 0]
    got = item_substitutes(spark.createDataFrame([(i,) for i in short], "StockItemID BIGINT"), *tables(spark, names, seen), best=3).collect()
    ranked = [i for i, _ in Counter(i for _, i in seen).most_common() if i not in short and i != 39][:3]
    buyers = defaultdict(set)
    for c, i in seen:
        buyers[i].add(c)

    def hits(pairs):
        return sum((c, b) in hidden for a, b in pairs for c in buyers[a])
    assert hits({(r.StockItemID, r.SubstituteID) for r in got}) > 1.2 * hits({(a, b) for a in short for b in ranked})


def test_whole_tables(spark, odd):
    rows = inventory.item_substitutes(spark, odd).collect()
    assert len({(r.StockItemID, r["rank"]) for r in rows}) == len(rows)
    assert all(r.QuantityOnHand > 0 and 0 < r.score <= 1.000001 for r in rows)
    assert not {r.StockItemID for r in rows} & {r.SubstituteID for r in rows}
