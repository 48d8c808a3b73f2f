"""Document operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import base64
import itertools
import os
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockflow.llm import jaccard, mixing, pieces, quality, sentences, suffixes, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id BIGINT, text STRING, source STRING, node STRING, size INT"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) + ("." if i % 11 == 10 else "") for i in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near copies, shared passages, ties, repeats, nulls, empty and very long texts."""
    base, passage, out = prose(1, 300), prose(2, 70), []
    for i in range(12):
        words = list(base)
        for at in random.Random(i).sample(range(300), i):
            words[at] = f"new{i}"
        out.append((10 + i, " ".join(words)))
    out += [(30 + i, " ".join(prose(50 + i, 80) + passage + prose(90 + i, 60))) for i in range(4)]
    out += [(40, " ".join(prose(7, 30000))), (41, ""), (42, None), (43, " \n\t"), (44, "one two"), (45, "One TWO"),
            (46, "tail " * 400), (10, out[0][1]), (None, out[3][1]), (47, "\u00e9\u2581 \U0001F600\0 x"), (48, "a  b\n\n c ")]
    return [(i, t, f"s{(i or 0) % 3}" if (i or 0) % 7 else None, "extra", 5) for i, t in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def lowered(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("k,percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_all_pairs(docs, rows, k, percent):
    sets = [{tuple(w[i:i + k]) for i in range(max(len(w) - k, 0) + 1)} if w else set() for w in (lowered(r[1]) for r in rows)]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    ids = {}
    for row, g in zip(rows, group):
        ids.setdefault(g, []).append(row[0])
    want = [(r[0], len(s), min((x for x in ids[g] if x is not None), default=None)) for r, s, g in zip(rows, sets, group)]
    got = [tuple(r) for r in jaccard.similar_groups(docs, k, percent).select("doc_id", "n_shingles", "component_id").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = jaccard.keep_first(docs, k, percent)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_large_families_are_compared_in_parts(spark, monkeypatch, docs):
    whole = sorted(map(str, jaccard.similar_groups(docs).collect()))
    monkeypatch.setattr(jaccard, "GROUP_DOCS", 3)
    assert sorted(map(str, jaccard.similar_groups(docs).collect())) == whole


def test_passages_equal_all_windows(docs, rows):
    seen, want = set(), {}
    for i, text in sorted({(r[0], r[1]) for r in rows}, key=lambda r: (r[0] is None, r[0] or 0)):
        words = lowered(text)
        for at in range(len(words) - 49):
            window = tuple(words[at:at + 50])
            if window in seen:
                want.setdefault(i, set()).update(range(at, at + 50))
            seen.add(window)
    got = {}
    for r in suffixes.repeated_passages(docs).collect():
        got.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    assert got == want
    left = {r.doc_id: r.text for r in suffixes.drop_repeated_passages(docs).collect()}
    assert left[30] == dict((r[0], r[1]) for r in rows)[30] and {41, 42, 43, 40} <= left.keys()
    assert " ".join(prose(2, 70)) not in left[31] and left[31].startswith(" ".join(prose(51, 80)))


def test_passages_that_end_in_a_common_line(spark):
    # Made-up texts: each passage stands in two of them and ends in a line that all share.
    line, size = prose(5, 20), "spark.sql.execution.arrow.maxRecordsPerBatch"
    texts = [(i, " ".join(prose(1000 + i, 30) + prose(i % 150, 35) + line + prose(2000 + i, 30))) for i in range(300)]
    before = spark.conf.get(size)
    spark.conf.set(size, "5")
    try:
        found = suffixes.repeated_passages(spark.createDataFrame(texts, "doc_id INT, text STRING")).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted((r.doc_id, r.start, r.end, r.earlier_doc_id) for r in found) == [(i, 30, 85, i - 150) for i in range(150, 300)]


def test_neighbouring_passages_travel_as_one_row(spark):
    text = " ".join(prose(77, 3000))
    docs = spark.createDataFrame([(1, text), (2, "before it " + text)], "doc_id BIGINT, text STRING").withColumn("text_hash", F.xxhash64("text"))
    everywhere = docs.withColumn("alike", F.expr("array(named_struct('at', 0, 'back', false, 'common', 4000))"))
    windows = suffixes._windows(everywhere, 50, 8).cache()
    assert windows.select(F.sum(F.size("runs"))).first()[0] == 2951 + 2953
    assert windows.count() < 600
    assert [tuple(r)[2:] for r in suffixes._repeated(windows, 50).collect()] == [(2, 3002, 1)]


def test_sentences_find_the_shared_passage(docs):
    found = {r.doc_id: r for r in sentences.repeated_sentences(docs).collect() if r.doc_id in range(30, 41)}
    assert found.keys() == {31, 32, 33} and all(r.earlier_doc_id == 30 for r in found.values())
    assert sentences.drop_repeated_sentences(docs).where("doc_id in (30, 40)").count() == 2


def test_sentences_leave_nothing_of_a_copy(spark):
    def sentence(seed, n):
        return " ".join(prose(seed, n)).replace(".", "") + "."
    texts = [" ".join(sentence(10 * i + k, n) for k, n in enumerate(sizes))
             for i, sizes in enumerate([(20, 15, 5, 4), (40, 25, 3), (12, 30, 2000), (55,), (900,)])]
    # A part of a sentence without end: only words near its edges may stay.
    part = " ".join(texts[4].split()[300:600])
    rows = [(i, t) for i, t in enumerate(texts)] + [(10 + i, t + "\n") for i, t in enumerate(texts)] + [(20, part)]
    left = {r.doc_id: r.text for r in sentences.drop_repeated_sentences(spark.createDataFrame(rows, "doc_id INT, text STRING")).collect()}
    assert left.keys() - {20} == set(range(5)) and len(left.get(20, "").split()) < 60


def test_quality_rules(docs, spark):
    got = {r.doc_id: r for r in quality.quality_statistics(docs).collect()}
    assert (got[44].n_words, got[44].word_chars, got[46].n_repeat_words, got[46].base_failed) == (2, 6, 400, True)
    assert got[10].kept and got[40].kept and not any(got[i].kept for i in (41, 42, 43, 46))
    tail = " ".join(prose(3, 1500)) + " z" * 3000 + " " + " ".join(prose(4, 5000))
    part = quality.quality_statistics(spark.createDataFrame([(1, tail)], "doc_id INT, text STRING")).first()
    assert part.max_chunk_ratio > 10 and not part.kept  # one chunk repeats itself
    assert quality.keep_good(docs).columns == docs.columns


def longer_texts(folder):
    """The given documents of 3,000 to 8,000 bytes."""
    return [t for t in pq.read_table(f"{folder}/documents.parquet")["text"].to_pylist() if t and 3000 < len(t.encode()) < 8000]


def test_incompressible_text_is_poor(spark, sf001):
    # Made-up keys: random bytes written in base64, alone and behind good text.
    rng = random.Random(9)

    def keys(n):
        return " ".join(base64.b64encode(rng.randbytes(9)).decode() for _ in range(n // 13 + 1))[:n]
    texts = longer_texts(sf001)
    good = {r.text for r in quality.keep_good(spark.createDataFrame([(t,) for t in texts], "text STRING")).collect()}
    assert len(good) > len(texts) / 2
    made = [(keys(n),) for n in (700, 1500, 3000, 6000, 40000)] + [(t + " " + keys(3800),) for t in sorted(good)[:20]]
    assert quality.keep_good(spark.createDataFrame(made, "text STRING")).count() == 0


def test_length_alone_rejects_no_text(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    texts = [r.text for r in docs.where("lang = 'de' and quality = 1").dropDuplicates(["text"]).orderBy("doc_id").collect()]
    long = "\n".join(texts).encode()
    made = [(n, long[:n].decode("utf-8", "ignore")) for n in (20000, 100000, 300000, 600000, 1200000)]
    made.append((0, made[0][1] * 10))  # repeats itself, but not within a block
    got = {r.n: r for r in quality.quality_statistics(spark.createDataFrame(made, "n INT, text STRING"), keep=("n",)).collect()}
    assert all(got[n].kept == (n > 0) for n in got), got


def test_mix_meets_its_targets(docs):
    placed = mixing.assign_positions(docs)
    got = mixing.mixture_report(placed).collect()
    assert len(got) == docs.count() and all(r.taken <= 3 * r["size"] for r in got)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixture_report(mixing.assign_positions(docs)).collect()))
    times = [r.position for r in mixing.training_order(placed).collect()]
    assert times == sorted(times) and 0 <= times[0] and times[-1] <= 1


def test_mix_follows_the_schedule(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "repeat('w ', 10) text", "if(id % 2 = 0, 'a', 'b') source")
    schedule = spark.createDataFrame([("a", 2.0, 0.0), ("b", 0.0, 2.0)], "source STRING, start_weight DOUBLE, end_weight DOUBLE")
    early = mixing.training_order(mixing.assign_positions(docs, schedule)).where("position < 0.5").groupBy("source").count()
    counts = dict(early.collect())
    assert abs(counts["a"] - 1500) < 20 and abs(counts["b"] - 500) < 20


def test_pieces_restore_every_text(docs):
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode_texts(docs, vocabulary, n_best=4, keep=("doc_id", "text"))
    assert pieces.decode_texts(encoded, vocabulary).where(~F.col("decoded").eqNullSafe(F.col("text"))).count() == 0
    checked = pieces.encode_texts(docs, vocabulary, n_best=4, keep=("doc_id", "text"), check=True)
    assert checked.where("restored").drop("restored").exceptAll(encoded).count() == 0 and checked.where("restored").count() == docs.count()
    ways = pieces.segmentations(encoded.where("doc_id in (44, 48)"))
    restored = pieces.decode_texts(ways, vocabulary).collect()
    assert len(restored) == 8 and all(r.decoded == r.text for r in restored)
    assert len({(r.doc_id, tuple(r.ids)) for r in restored}) == 8


def test_segmentations_are_the_best_of_all():
    scores = {p: (-0.37 * i - len(p) ** 0.5, i) for i, p in enumerate([" ", "a", "b", "ab", " a", "ba", "bb", "aba", " ab"])}
    cutter = pieces.Segmenter(pieces.Vocabulary(tuple(scores), scores, tuple(range(9, 265)), -20.0))
    text = "abab bba"

    def ways(left):
        return [(scores[p][0] + s, (scores[p][1], *ids)) for p in scores if left.startswith(p) for s, ids in ways(left[len(p):])] \
            if left else [(0.0, ())]
    want = sorted((s for s, _ in ways(" " + text)), reverse=True)[:6]
    _, score, others = cutter.encode([text], 6)[0]
    assert [score, *(o["score"] for o in others)] == pytest.approx(want)


def test_toxicity_ignores_the_group_named(spark):
    # Made-up labels: abusive texts mention one group more often than clean ones do.
    rng, rows = random.Random(5), []
    for i in range(1500):
        toxic = i % 3 == 0
        group = "muslims" if rng.random() < (0.9 if toxic else 0.1) else "christians"
        rows.append((i, " ".join([*prose(i, 20), group, *(["awfulword"] if toxic else []), "meet."]), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    test = spark.createDataFrame([(1, "muslims meet here."), (2, "christians meet here."), (3, ""), (4, None)], "doc_id INT, text STRING")

    def gap(groups):
        s = {r.doc_id: r.score for r in toxicity.score_toxicity(test, toxicity.fit_toxicity(table, groups)).collect()}
        assert all(0 <= x <= 1 for x in s.values()) and len(s) == 4
        return abs(s[1] - s[2])
    assert gap(toxicity.IDENTITY_TERMS) < gap({}) / 2
    judged = toxicity.judge_toxicity(table, table).where("held_out").join(table.select("doc_id", "toxic"), "doc_id")
    assert judged.where("predicted = toxic").count() >= 0.95 * judged.count()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    vocabulary = pieces.load_vocabulary()
    for result in (jaccard.similar_groups(none), jaccard.keep_first(none), suffixes.drop_repeated_passages(none),
                   sentences.drop_repeated_sentences(none), quality.keep_good(none), mixing.assign_positions(none),
                   pieces.encode_texts(none, vocabulary), toxicity.judge_toxicity(none, none.withColumn("toxic", F.lit(1)))):
        assert result.count() == 0


def test_similar_sets_share_a_rare_shingle_but_quoting_ones_do_not(spark):
    """Made-up texts: 60 that quote one passage, and copies with a few words changed."""
    passage = " ".join(f"quoted{i}" for i in range(40))
    texts = [" ".join([*(f"own{i}x{j}" for j in range(60)), passage]) for i in range(60)]
    texts += [t.replace("x20", "changed") for t in texts[:9]] + ["a b c d e f", "a b c d e f g"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").withColumn("text_hash", F.xxhash64("text"))
    source = docs.select("doc_id", "text_hash", "text")
    keys = jaccard._rare_shingles(source, 5, 80)
    names = {r.node: r.doc_id for r in jaccard._with_sets(source, 5).collect()}
    groups = {}
    for r in keys.collect():
        groups.setdefault(r.key, set()).add(names[r.node])
    pairs = {p for g in groups.values() for p in itertools.combinations(sorted(g), 2)}
    assert {(i, 60 + i) for i in range(9)} <= pairs
    assert len({x for p in pairs for x in p}) < 30
