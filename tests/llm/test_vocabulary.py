"""Byte pairs, spellings and phrases against a tokenizer library and brute force, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from stockflow.llm import byte_pairs, phrases, spelling


def mixed(seed: int, n: int) -> str:
    parts = ["word", "ab'", "'re", " ", "  ", "\n\n ", "é", "123", "!?", ",", "　", "x's ", " \t y", "\x1c", "Ώ"]
    return "".join(random.Random(seed).choices(parts, k=n))


@pytest.mark.parametrize("chunk", [None, 300])
def test_byte_pairs_equal_the_library(spark, monkeypatch, chunk):
    if chunk:  # chunks so short that most texts have several
        monkeypatch.setattr(byte_pairs, "CHUNK", chunk)
        monkeypatch.setattr(byte_pairs, "OVERLAP", 60)
    ranks = byte_pairs.load_byte_pairs()
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [(i, mixed(i, 40 * i)) for i in range(40)] + [(50, "a " * 200 + "z" * 900 + " b" * 200), (51, " " * 1000), (52, ""), (None, None)]
    texts += [texts[30], (7, "<|endoftext|>"), (53, mixed(1, 30000))]
    docs = spark.createDataFrame(texts, "digest INT, text STRING").withColumn("place", F.lit("extra"))
    encoded = byte_pairs.encode_texts(docs, ranks, keep=("digest", "text", "place"))
    rows = byte_pairs.decode_ids(encoded, ranks).collect()
    assert len(rows) == len(texts) and encoded.columns == ["digest", "text", "place", "ids"]
    for row in rows:
        assert row.ids == (None if row.text is None else plain.encode_ordinary(row.text))
        assert row.text is None or bytes(row.decoded).decode() == row.text
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs.limit(0), ranks, keep=()), ranks).count() == 0


def test_spellings_equal_all_pairs(spark):
    rng = random.Random(3)
    words = {}
    for _ in range(150):
        word = "".join(rng.choices("aabcéÿ", k=rng.randint(5, 9)))
        words[word] = rng.randint(3, 60)
        for _ in range(4):  # near words, some of them near each other
            at = rng.randrange(len(word))
            words[word[:at] + rng.choice(["", "a", "b", word[at] + "c", "aa"]) + word[at + 1:]] = rng.randint(3, 30)
    words = {w: n for w, n in words.items() if len(w) >= 5}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))
    forms, want = {}, {}
    for word, n in words.items():
        close = sorted((-words[w], w) for w in words if near(word, w))
        forms[word] = close[0][1] if close and -close[0][0] >= 2 * n else None
        want[word] = (forms[word], n, len(close), -close[0][0] if forms[word] else None)

    def root(word):
        return root(forms[word]) if forms[word] else word
    table = spark.createDataFrame(list(words.items()), "word STRING, n BIGINT")
    got = spelling.spelling_groups(table).collect()
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in got} == want and len(got) == len(words)
    assert {r.word: r.root for r in got} == {w: root(w) for w in words} and len({root(w) for w in words}) < len(words)
    assert spelling.spelling_groups(table.limit(0)).count() == 0


def test_cheapest_disjoint_pairs_of_letters():
    rng = random.Random(1)
    for _ in range(200):
        size = rng.randint(4, 9)
        cost = {i: rng.randint(1, 9) for i in rng.sample(range(size - 1), 3)}
        best = min(cost[a] + cost[b] for a in cost for b in cost if b >= a + 2)
        a, b = spelling.disjoint_pair(size, cost)
        assert b >= a + 2 and cost[a] + cost[b] == best


def test_word_counts(spark):
    docs = spark.createDataFrame([(1, "Größe GRÖSSE größe, abcde1abcde ABCDE"), (2, None), (3, "größe")], "doc_id INT, text STRING")
    assert {tuple(r) for r in spelling.count_words(spelling.text_words(docs)).collect()} == {("größe", 3), ("abcde", 3)}


@pytest.mark.parametrize("budget", [50, 1_000_000])
def test_phrases_equal_all_counts(spark, budget):
    rng = random.Random(8)
    texts = [(rng.choice(["en", "en", "de", None]), "".join(
        rng.choice(["New York", "a", "B", "of the", "é", "x x x", "rare%d" % rng.randrange(500)]) + rng.choice([" ", " ", "\t ", ", ", "\n", "\xa0"])
        for _ in range(60))) for _ in range(120)] + [("fr", None), ("fr", ""), ("fr", " . ")]
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in texts:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(k))))
    want = set()
    for lang, found in counts.items():
        rows = []
        for phrase, a in found.items():
            longer = [n for p, n in found.items() if len(p) == 3 > len(phrase) and n >= 10 and phrase in (p[:2], p[1:])]
            if len(phrase) > 1 and a >= 10 and not any(2 * n >= a for n in longer):
                score, k = min((10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        want |= {(lang, i + 1, p.decode(), -a, x, y, sizes[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(rows)[:15])}
    docs = spark.createDataFrame(texts, "lang STRING, text STRING").withColumn("word", F.lit(1)).repartition(5)
    got = phrases.collocations(docs, top=15, budget=budget).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 30
    assert phrases.collocations(docs.limit(0)).count() == 0
