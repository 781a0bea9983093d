import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tonality.operators import metrics as M

# Eight scored rows with a tie at 0.8 (a small hand-checked case).
LABELS = [1, 1, 0, 1, 1, 0, 1, 0]
SCORES = [0.9, 0.8, 0.8, 0.3, -0.1, -0.2, -0.4, -0.7]


@pytest.fixture(scope="module")
def eight(spark):
    rows = [(float(l), s, 1.0 if s > 0 else 0.0) for l, s in zip(LABELS, SCORES)]
    return spark.createDataFrame(rows, "label double, score double, prediction double")


def test_areas_on_eight_rows(eight):
    r = M.areas(eight).collect()[0]
    assert r.auc_roc == pytest.approx(0.7, abs=1e-6)
    assert r.auc_pr == pytest.approx(0.801429, abs=1e-6)


def test_f1_accuracy_confusion_on_eight_rows(eight):
    assert M.weighted_f1(eight).collect()[0][0] == pytest.approx(0.630952, abs=1e-6)
    assert M.accuracy(eight).collect()[0][0] == pytest.approx(0.625)
    cells = {(r.label, r.prediction): r.n for r in M.confusion_counts(eight).collect()}
    assert cells == {(0.0, 0.0): 2, (0.0, 1.0): 1, (1.0, 0.0): 2, (1.0, 1.0): 3}


def test_roc_points_on_eight_rows(eight):
    pts = sorted((r.step, r.fpr, r.tpr) for r in M.roc_points(eight).collect())
    expected = [(0, 0, 0), (1, 0, 0.2), (2, 1 / 3, 0.4), (3, 1 / 3, 0.6), (4, 1 / 3, 0.8),
                (5, 2 / 3, 0.8), (6, 2 / 3, 1), (7, 1, 1)]
    assert [p[0] for p in pts] == [e[0] for e in expected]
    for p, e in zip(pts, expected):
        assert p[1] == pytest.approx(e[1]) and p[2] == pytest.approx(e[2])


def test_missing_class_gives_null(spark):
    df = spark.createDataFrame([(1.0, 0.3, 1.0), (1.0, 0.1, 0.0)], "label double, score double, prediction double")
    r = M.areas(df).collect()[0]
    assert r.auc_roc is None and r.auc_pr is None


def test_matches_spark_evaluators_with_many_ranges(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        label = float(rnd.random() < 0.4)
        score = round(rnd.gauss(label, 1.0), 2)  # rounding makes ties
        rows.append((["a", "b"][i % 2], label, score, float(score > 0.5)))
    df = spark.createDataFrame(rows, "g string, label double, score double, prediction double")
    # Small ranges force several range partitions with offsets.
    cum = M.cumulative(df, by=["g"], rows_per_range=50)
    got = {r.g: (r.auc_pr, r.auc_roc) for r in M._areas(cum, ["g"]).collect()}
    for g in ("a", "b"):
        sub = df.where(F.col("g") == g).select("label", F.array(-F.col("score"), F.col("score")).alias("raw"))
        vec = spark.createDataFrame([(r.label, Vectors.dense(r.raw)) for r in sub.collect()], ["label", "rawPrediction"])
        roc = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(vec)
        pr = BinaryClassificationEvaluator(metricName="areaUnderPR", numBins=0).evaluate(vec)
        assert got[g][1] == pytest.approx(roc, abs=1e-9)
        assert got[g][0] == pytest.approx(pr, abs=1e-9)
        f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(df.where(F.col("g") == g))
        assert M.weighted_f1(df.where(F.col("g") == g)).collect()[0][0] == pytest.approx(f1, abs=1e-9)


def test_binned_equals_exact_when_few_scores(eight):
    assert M.binned_areas(eight).collect()[0].asDict() == pytest.approx(M.areas(eight).collect()[0].asDict())


def test_binned_close_to_exact_with_many_scores(spark):
    rnd = random.Random(3)
    rows = [(float(l), rnd.gauss(l, 1.5), 0.0) for l in (rnd.random() < 0.5 for _ in range(20000))]
    df = spark.createDataFrame(rows, "label double, score double, prediction double")
    exact = M.areas(df).collect()[0]
    binned = M.binned_areas(df, num_bins=1000).collect()[0]
    assert abs(exact.auc_roc - binned.auc_roc) < 0.002 and abs(exact.auc_pr - binned.auc_pr) < 0.002


def test_quantiles_are_scores_with_small_rank_error(spark):
    rnd = random.Random(5)
    vals = [rnd.random() for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "score double")
    ps = [i / 100 for i in range(1, 100)]
    got = sorted((r.p, r.value) for r in M.quantiles(df, "score", ps).collect())
    s = sorted(vals)
    prev = -math.inf
    for p, v in got:
        assert v in set(vals) and v >= prev
        prev = v
        rank = sum(1 for x in s if x <= v)
        assert abs(rank - p * len(s)) <= 0.01 * len(s)


def test_best_trial_lowest_id_wins_tie(spark):
    from tonality.operators.models import mark_best
    trials = spark.createDataFrame([(0, 0.80), (1, 0.91), (2, 0.91), (3, None)], "trial_id int, auc_roc double")
    assert [r.trial_id for r in mark_best(trials).where("is_best").collect()] == [1]


def test_top_k_ties_go_to_smaller_word(spark):
    from tonality.operators.words import top_k
    counts = spark.createDataFrame([("x", "b", 2), ("x", "a", 2), ("x", "c", 3)], "class_name string, word string, n long")
    assert [(r.rank, r.word) for r in top_k(counts, ["class_name"], k=2).orderBy("rank").collect()] == [(1, "c"), (2, "a")]


def test_confusion_counts_of_many_groups(spark):
    df = spark.range(12_000).selectExpr("id div 2 as g", "cast(id % 2 as double) as label", "0.0 as prediction")
    cells = M.confusion_counts(df, by=["g"])
    assert cells.count() == 6_000 * 4
    assert {(r.label, r.prediction): r.n for r in cells.where("g = 7").collect()} == {(0, 0): 1, (1, 0): 1, (0, 1): 0, (1, 1): 0}


def test_a_null_group_is_a_group(spark):
    rows = [(1.0, 1.0, 0.9), (1.0, 0.0, 0.4), (0.0, 0.0, 0.1), (0.0, 1.0, 0.6)]
    df = spark.createDataFrame([(g, *r) for g in ("a", None) for r in rows], "g string, label double, prediction double, score double")
    found = {r.g: r[1:] for r in M.summary(df, by=["g"]).collect()}
    assert len(found) == 2 and found[None] == found["a"] and found["a"][2] == 0.5


def test_a_summed_column_may_be_called_n(spark):
    from tonality.operators.ordered import running_totals
    df = spark.createDataFrame([(i, 2) for i in range(20)], "k long, n long")
    found = running_totals(df, order=[F.col("k")], sums=["n"], index="i", rows_per_range=6).collect()
    assert sorted((r.k, r.cum_n, r.i) for r in found) == [(i, 2 * i + 2, i + 1) for i in range(20)]
