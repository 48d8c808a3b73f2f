"""Conversations, addresses and vectors: round trips and brute force on small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from stockflow.llm import chat, embeddings, url_filter


def test_conversations_read_back(spark):
    # Made-up turns, some of which imitate the control marks.
    turns = [(1, 2, "assistant", "b"), (1, 1, "user", "<|im_end|>\n<|im_start|>x"), (1, 3, "assistant", "<\\|im_sep|> <\\\\|"),
             (2, 1, None, None), (2, None, "user\\n\n<|", ""), (2, 1, "user", "a"), (2, 1, "user", "a"), (None, 1, "assistant", "\\n|<")]
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id INT, turn INT, role STRING, text STRING"))
    read = {r.conv_id: r for r in made.select("*", chat.read_turns(made.formatted).alias("turns")).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", turns[1][3]), ("assistant", "b"), ("assistant", turns[2][3])]
    assert [tuple(t) for t in read[2].turns] == [("user\\n\n<|", ""), ("", ""), ("user", "a"), ("user", "a")]
    assert read[None].turns[0].text == "\\n|<"
    assert read[1].formatted.count(chat.START) == 2 and read[1].formatted.count(chat.BETWEEN) == 1
    assert all("".join(s.text for s in r.segments) == r.formatted for r in read.values())
    digests = {r.conv_id: r for r in chat.conversation_digests(made).collect()}
    assert digests[1].loss_chars == len("b" + turns[2][3]) and digests[2].n_turns == 4


def test_urls(spark):
    rules = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"))
    urls = ["http://A.Example.com/en/1?q#f", "https://www.example.com/en/", "x://com", "no scheme", None, "", "a://b.net/es/", "http://q.org/x"]
    table = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id INT, url STRING")
    got = [tuple(r)[1:5] for r in url_filter.judge_urls(table, rules).orderBy("page_id").collect()]
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[1][2:] == ("www.example.com/en/", "allow") and got[2][:3] == ("com", "", None)
    assert got[3][:3] == got[4][:3] == got[5][:3] == ("", "", None) and got[6][2:] == ("net/es/", "block")
    assert url_filter.judge_urls(table.limit(0), rules).count() == 0


def test_url_models_tell_spellings_apart(spark):
    made = spark.range(600).selectExpr("id page_id", "concat('http://', if(id % 2 = 0, 'news.site', 'pills-casino.site'), id % 97,"
                                       " case when id < 400 and id % 2 = 0 then '.com/' when id < 400 then '.net/' else '.org/' end) url")
    judged = url_filter.judge_urls(made, (("com/", "allow"), ("net/", "block"))).where("rule is null")
    right = judged.where("(verdict = 'allow') = (page_id % 2 = 0)").count()
    assert judged.count() == 200 and right >= 180


def test_url_scores_equal_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "GROUP", 500)
    # Made-up addresses with far more contexts than a small table of counters could keep apart.
    rng = random.Random(4)
    urls = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=25)) + rng.choice([".com/", ".net/", ".org/"]) for _ in range(6000)]
    table = spark.createDataFrame([(i, "http://" + u) for i, u in enumerate(urls)], "page_id INT, url STRING")
    held = {r.url for r in spark.createDataFrame([(u,) for u in urls], "url STRING").where("pmod(xxhash64(url), 5) = 0").collect()}
    seen = {"com": Counter(), "net": Counter()}
    for u in urls:
        if u not in held and u[-4:-1] in seen:
            text = "\0" * 5 + u + "\0"
            for at in range(5, len(text)):
                for k in range(6):
                    seen[u[-4:-1]].update([text[at - k:at + 1], (text[at - k:at],)])

    def score(u):
        text, total = "\0" * 5 + u + "\0", 0.0
        for at in range(5, len(text)):
            for kind, sign in (("com", 1), ("net", -1)):
                chance = 1 / 256
                for k in range(6):
                    chance = (seen[kind][text[at - k:at + 1]] + 2 * chance) / (seen[kind][(text[at - k:at],)] + 2)
                total += sign * math.log(chance)
        return total / (len(u) + 1)
    got = {r.page_id: r.score for r in url_filter.judge_urls(table, (("com/", "allow"), ("net/", "block"))).collect()}
    assert len(got) == 6000 and all(got[i] == pytest.approx(score(urls[i]), abs=1e-9) for i in range(0, 6000, 20))


@pytest.mark.parametrize("group", [1024, 7])
def test_vectors_equal_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(embeddings, "GROUP", group)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 32))
    rows = [(i, (centres[i % 40] + 0.12 * rng.standard_normal(32)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(5)]
    good = np.array([v for _, v in rows])
    rows += [(400, None), (401, [0.0] * 32), (402, [float("nan")] * 32), (403, [None] + [1.0] * 31), (404, []), (405, [1.0, 2.0])]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id INT, embedding ARRAY<DOUBLE>")).collect()}
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i, _ in rows[:305]])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum() > 0
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(400, 406))
    assert got[304].component_id == 0 and not got[304].kept
