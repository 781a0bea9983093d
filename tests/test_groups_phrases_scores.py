"""Groups, phrases, near spellings, resampled metrics and calibration, against plain versions on made-up rows."""

import collections
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tonality.operators import bootstrap, calibration, groups, phrases
from tonality.plans import exploration, features
from tonality.sources import tables


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_connected_nodes_share_their_smallest(spark):
    r = random.Random(1)
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(r.randint(200, 300), r.randint(200, 300)) for _ in range(60)]
    expected = smallest_reachable({n for a, b in links if a != b for n in (a, b)}, [x for x in links if x[0] != x[1]])
    found = groups.connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(expected) and {r["node"]: r["group"] for r in found} == expected


def test_rows_that_agree_in_a_column_are_grouped(spark):
    r = random.Random(2)
    rows = [(i, r.choice([None, *"abcdefgh"]) if i % 2 else f"t{i % 90}", r.choice([None, *range(40)])) for i in range(120)] + [(500 + i, "copy", 99) for i in range(80)]
    links = [(a[0], b[0]) for a, b in itertools.combinations(rows, 2) if any(x is not None and x == y for x, y in zip(a[1:], b[1:]))]
    found = groups.linked_groups(spark.createDataFrame(rows + rows[:5], "id long, x string, y long"), "id", ["x", "y"]).collect()
    assert len(found) == 200 and {r["id"]: r["group_id"] for r in found} == smallest_reachable([x[0] for x in rows], links)


def test_no_text_is_in_two_splits(spark, small):
    found = features.leak_free_split_reviews(spark, small)
    reviews = tables.complete_reviews(spark, small)
    assert found.count() == reviews.select("review_id").distinct().count()
    sizes = [r["count"] for r in found.groupBy("group_id").count().collect()]
    assert max(sizes) > 1
    rows = found.join(reviews, "review_id").where("body rlike '[a-zA-Z]{4}'")
    assert rows.groupBy("body").agg(F.countDistinct("split").alias("n")).where("n > 1").count() == 0
    shares = {r["split"]: r["count"] for r in found.groupBy("split").count().collect()}
    for split, f in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
        assert abs(shares[split] - f * sum(sizes)) <= 4 * math.sqrt(f * (1 - f) * sum(n * n for n in sizes))


def test_collocations_match_a_plain_count(spark):
    r = random.Random(3)
    texts = [[r.choice("abcdef") for _ in range(r.randint(0, 9))] + ["waste", "of", "money", "x"][: r.randint(0, 4)] for _ in range(400)] + [None]
    total, single, counts = sum(map(len, texts[:-1])), collections.Counter(w for t in texts[:-1] for w in t), collections.Counter()
    for t in texts[:-1]:
        counts.update(" ".join(t[i : i + k]) for k in range(2, 5) for i in range(len(t) - k + 1))
    expected = {}
    for p, n in counts.items():
        association = math.log(n / total) - sum(math.log(single[w] / total) for w in p.split())
        if n >= 12 and association > 0:
            expected[p] = (len(p.split()), n, pytest.approx(association))
    df = spark.createDataFrame([(t,) for t in texts], "words array<string>")
    found = {r["phrase"]: (r["n_words"], r["n"], r["association"]) for r in phrases.collocations(df, longest=4, least=12, share=0.0001).collect()}
    assert found == expected and "waste of money" in found


def one_slip(a, b):
    if len(a) == len(b):
        d = [i for i in range(len(a)) if a[i] != b[i]]
        return len(d) == 1 or len(d) == 2 and d[1] == d[0] + 1 and a[d[0]] == b[d[1]] and a[d[1]] == b[d[0]]
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    r = random.Random(4)
    words = {"".join(r.choices("abc", k=r.randint(3, 6))): r.randint(1, 4) for _ in range(150)}
    expected = {(a, b, words[a], words[b]) for a, b in itertools.permutations(words, 2) if one_slip(a, b) and (-words[a], a) < (-words[b], b)}
    found = [tuple(r) for r in phrases.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


@pytest.mark.parametrize("name", ["vocabulary_spelling_variants", "word_collocations"])
def test_vocabulary_jobs_match_sql(spark, small, name):
    assert_matches_sql(getattr(exploration, name)(spark, small), small, name)


def test_intervals_are_as_wide_as_chance(spark):
    r = np.random.default_rng(5)
    label = (r.random(2000) < 0.6).astype(float)
    score = label + r.normal(size=2000)
    rows = [(m, i, float(y), float(s), float(s > 0.5)) for m in ("a", "b") for i, (y, s) in enumerate(zip(label, score))]
    scored = spark.createDataFrame(rows, "model string, key long, label double, score double, prediction double").repartition(5)
    found = {(x["model"], x["metric"]): (x["lower"], x["upper"]) for x in bootstrap.intervals(scored, "model", "key").collect()}
    assert len(found) == 8 and all(found["a", m] == found["b", m] for m in bootstrap.METRICS)
    a = float(np.mean((score > 0.5) == label))
    s = math.sqrt(a * (1 - a) / 2000)
    low, high = found["a", "accuracy"]
    assert abs(low - (a - 1.96 * s)) < 0.4 * s and abs(high - (a + 1.96 * s)) < 0.4 * s
    auc = np.mean([(score[label == 1][:, None] > score[label == 0]).mean()])
    low, high = found["a", "auc_roc"]
    assert low < auc < high and 0.01 < high - low < 0.08


def test_one_draw_of_each_row_gives_the_plain_metrics():
    cells = [{"range": -r, "label": y, "prediction": float(r > 1), "sums": [n]} for r, y, n in ((3, 1.0, 4), (3, 0.0, 1), (2, 1.0, 2), (1, 0.0, 3), (0, 1.0, 1), (0, 0.0, 2))]
    found = {m: v[0] for m, v in bootstrap.metrics_of_sums(cells).items()}
    # Of 42 pairs of a positive and a negative row, 31 are in order and 6 are ties.
    assert found["accuracy"] == pytest.approx(11 / 13) and 0 < found["auc_pr"] < 1
    assert found["auc_roc"] == pytest.approx(sum(p * n * ((a < b) + (a == b) / 2) for a, p in ((-3, 4), (-2, 2), (0, 1)) for b, n in ((-3, 1), (-1, 3), (0, 2))) / 42)
    assert np.isnan(bootstrap.metrics_of_sums(cells[:1])["auc_roc"][0])


def test_probabilities_rise_with_the_score(spark):
    r = random.Random(6)
    rows = [(i, float(r.random() < i % 50 / 50), i % 50 / 10 - 2.0, i % 3 > 0) for i in range(600)] + [(601, 1.0, math.nan, True), (602, 0.0, -math.inf, True), (603, 0.0, 99.0, False)]
    scored = spark.createDataFrame(rows, "id long, label double, score double, train boolean")
    found = sorted((x["score"], x["probability"], x["label"], x["train"], x["id"]) for x in calibration.with_probability(scored, F.col("train")).collect())
    missing = {x[4] for x in found if x[1] is None}
    assert missing == {601, 602}
    kept = sorted(x for x in found if x[1] is not None)
    assert all(0 <= a[1] <= b[1] <= 1 for a, b in zip(kept, kept[1:]))
    fitted = [x for x in kept if x[3]]
    assert sum(x[1] for x in fitted) == pytest.approx(sum(x[2] for x in fitted))
    assert calibration.with_probability(scored, F.lit(False)).where("probability is not null").count() == 0
