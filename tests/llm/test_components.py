"""Connected components of random links against a plain walk over them."""

from __future__ import annotations

import random

import numpy as np

from stockflow.llm.components import connected_components, smallest_reachable


def test_components_equal_a_walk(spark):
    rng = random.Random(4)
    links = [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1060)]
    low = {x: x for link in links for x in link}
    for _ in low:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    want = {x: r for x, r in low.items() if x != r}
    assert dict(zip(*(x.tolist() for x in smallest_reachable(*np.array(links).T)))) == want
    table = spark.createDataFrame(links, "a BIGINT, b BIGINT").repartition(5)
    assert {r.node: r.root for r in connected_components(table, "a", "b").collect()} == want
