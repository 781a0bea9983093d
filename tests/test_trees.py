"""Trees grown by counting sparse entries choose the splits that Spark ML does."""

import random
import re

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tonality.operators import models as MO
from tonality.operators.trees import DecisionTree, RandomForest, grow_tree, tree_scores
from tonality.plans import models


def sparse_rows(spark, n, n_features=40, values=(0.7, 1.4, 2.1), seed=3):
    r = random.Random(seed)
    rows = []
    for i in range(n):
        held = sorted(r.sample(range(n_features), r.randint(0, 9)))
        label = float((3 in held) != (r.random() < 0.2) or 7 in held and 11 in held)
        rows.append((i, Vectors.sparse(n_features, held, [r.choice(values) for _ in held]), label))
    return spark.createDataFrame(rows, ["review_id", "features", "label"])


def splits_of(model):
    return {(int(f), float(t)) for f, t in re.findall(r"If \(feature (\d+) <= ([-\d.E]+)\)", model.toDebugString)}


def test_same_splits_and_predictions_as_spark_ml(spark):
    rows = sparse_rows(spark, 700)
    for depth in (1, 4):
        model = MO.decision_tree(max_depth=depth).fit(rows)
        nodes = grow_tree(rows, max_depth=depth)
        # Spark ML afterwards joins leaves that predict the same, so it may name fewer splits.
        assert splits_of(model) and splits_of(model) <= {(n["feature"], n["threshold"]) for n in nodes.values() if "feature" in n}
        theirs = {r["review_id"]: r["prediction"] for r in model.transform(rows).collect()}
        assert {r["review_id"]: r["prediction"] for r in tree_scores(nodes, rows).collect()} == theirs


def test_leaves_count_their_rows(spark):
    rows = sparse_rows(spark, 400, values=[x / 7 for x in range(-60, 60)])  # more values than bins
    nodes = grow_tree(rows, max_depth=3)
    found = tree_scores(nodes, rows).groupBy("raw_negative", "raw_positive").agg(F.sum(1 - F.col("label")).alias("n0"), F.sum("label").alias("n1")).collect()
    leaves = [(n["negative"], n["positive"]) for n in nodes.values() if "feature" not in n]
    assert len(leaves) > 4 and sum(a + b for a, b in leaves) == 400
    for r in found:
        times = leaves.count((r["raw_negative"], r["raw_positive"]))
        assert (r["n0"], r["n1"]) == (times * r["raw_negative"], times * r["raw_positive"])


def test_rows_that_teach_nothing(spark):
    rows = sparse_rows(spark, 20)
    odd = rows.withColumn("label", F.when(F.col("review_id") < 3, None).otherwise(1.0))
    assert grow_tree(odd) == {1: {"negative": 0.0, "positive": 17.0}}
    assert {r["prediction"] for r in tree_scores(grow_tree(odd), rows).collect()} == {1.0}
    assert grow_tree(rows.limit(0)) == {1: {"negative": 0.0, "positive": 0.0}}


def test_tree_on_all_reviews_scores_like_spark_ml(spark, small):
    theirs = {r["review_id"]: r["prediction"] for r in models.train_decision_tree(spark, small).collect()}
    ours = {r["review_id"]: r["prediction"] for r in models.train_tree_on_all_rows(spark, small).collect()}
    assert ours.keys() == theirs.keys()
    assert sum(ours[i] == theirs[i] for i in ours) >= 0.97 * len(ours)


def test_forest_learns_from_samples_of_all_rows(spark):
    rows = sparse_rows(spark, 900)
    model = RandomForest(n_trees=30, max_depth=4).fit(rows)
    assert len({t[1]["positive"] for t in model.trees}) > 5
    assert all(700 < t[1]["negative"] + t[1]["positive"] < 1100 for t in model.trees)
    scored = MO.scores(model, rows, keep=["review_id"]).collect()
    assert all(abs(r.raw_negative + r.raw_positive - 30) < 1e-9 and (r.prediction == 1) == (r.raw_positive > r.raw_negative) for r in scored)
    theirs = MO.random_forest(num_trees=30, max_depth=4).fit(rows).transform(rows).where("prediction = label").count()
    assert abs(sum(r.prediction == r.label for r in scored) - theirs) < 60


def test_compared_trees_take_any_number_of_rows():
    assert not any(isinstance(e, MO.TREES) for e in MO.default_estimators().values())


def test_joined_leaves_count_rows_like_spark_ml(spark):
    rows = sparse_rows(spark, 700)
    found = [
        {r.review_id: (r.raw_negative, r.raw_positive) for r in MO.scores(e.fit(rows), rows, keep=["review_id"]).collect()}
        for e in (MO.decision_tree(max_depth=5), DecisionTree(max_depth=5))
    ]
    assert found[0] == found[1]


def test_tree_jobs_leave_no_row_out(spark, small, monkeypatch):
    monkeypatch.setattr(MO, "tree_rows", lambda rows: rows.limit(0))
    assert models.train_decision_tree(spark, small).where("raw_negative + raw_positive > 0").count() > 0
