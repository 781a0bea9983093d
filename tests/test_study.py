"""Laws that stored splits, fitted models and their reports keep, on a small folder of tables."""

import os

import pytest
from pyspark.ml.classification import LinearSVCModel
from pyspark.sql import functions as F

from tonality.operators import models as MO
from tonality.plans import features, ingest, models, study
from tonality.sources import stages, stored, tables


@pytest.fixture(scope="module")
def root(spark, small, tmp_path_factory):
    """The small tables with three of the candidate settings."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name in ("reviews", "stop_words", "pending_reviews", "svm_param_sets"):
        table = tables.read_table(spark, small, name)
        table = table.where("trial_id < 3") if name == "svm_param_sets" else table
        table.write.parquet(tables.table_path(out, name))
    return out


def area(points):
    """Trapezoid area under one curve's points."""
    points = sorted(points, key=lambda p: p.step)
    assert (points[0].fpr, points[0].tpr, points[0].threshold) == (0.0, 0.0, None)
    assert (points[-1].fpr, points[-1].tpr) == (1.0, 1.0)
    steps = list(zip(points, points[1:]))
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in steps)
    return sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in steps)


def by(rows, key):
    groups = {}
    for r in rows:
        groups.setdefault(r[key], []).append(r)
    return groups


def test_splits_hold_every_complete_review_and_are_found_again(spark, root):
    rows = study.preprocess_and_store_splits(spark, root)
    assert rows.count() == tables.complete_reviews(spark, root).count()
    assert {r.split for r in rows.select("split").distinct().collect()} == {"train", "validation", "test"}
    assert rows.where("label <> if(sentiment = 2, 1, 0)").count() == 0
    first = study.stored_splits(spark, root)
    assert study.stored_splits(spark, root) == first
    study.preprocess_and_store_splits(spark, root)
    assert study.stored_splits(spark, root) != first


def test_changed_tables_are_a_new_version(spark, root, tmp_path):
    path = tables.table_path(str(tmp_path), "reviews")
    spark.range(3).write.parquet(path)
    before = stages.input_version(spark, str(tmp_path), ["reviews"])
    assert stages.input_version(spark, str(tmp_path), ["reviews"]) == before
    spark.range(3).write.mode("append").parquet(path)
    assert stages.input_version(spark, str(tmp_path), ["reviews"]) != before


def test_a_stopped_run_is_not_found(spark):
    def stopped():
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        stages.reuse(spark, "stopped", "1", stopped)
    assert stages.reuse(spark, "stopped", "1", lambda: "second") == "second"
    assert stages.reuse(spark, "stopped", "1", stopped) == "second"


def test_comparison_reports_agree_with_each_other(spark, root):
    report = {r.model: r for r in study.model_comparison_report(spark, root).collect()}
    assert set(report) == {"svm", "decision_tree", "random_forest", "naive_bayes"}
    rows = stored.read_splits(spark, study.stored_splits(spark, root), "validation").count()
    cells = by(study.validation_confusion_by_model(spark, root).collect(), "model")
    curves = by(study.validation_roc_points_by_model(spark, root).collect(), "model")
    for name, r in report.items():
        assert sum(c.n for c in cells[name]) == rows
        assert sum(c.n for c in cells[name] if c.label == c.prediction) / rows == pytest.approx(r.accuracy)
        assert area(curves[name]) == pytest.approx(r.auc_roc)
        assert 0 <= r.weighted_f1 <= 1 and 0 < r.auc_pr <= 1


def test_models_can_be_ranked_by_probability(spark, root):
    prep = study.prepare(spark, study.stored_splits(spark, root), names=("train",))
    model = MO.naive_bayes().fit(prep.splits["train"])
    scored = MO.scores(model, prep.splits["train"], rank_by="probability").collect()
    assert all(0 <= r.score <= 1 and (r.score > 0.5) == (r.prediction == 1) for r in scored)


def test_search_marks_one_best_setting_and_keeps_every_curve(spark, root):
    trials = study.svm_random_search(spark, root).collect()
    assert len(trials) == 3
    best = [t for t in trials if t.is_best]
    assert [t.trial_id for t in best] == [min((-t.auc_roc, t.trial_id) for t in trials)[1]]
    curves = by(study.svm_search_trial_curves(spark, root).collect(), "trial_id")
    assert {t.trial_id: pytest.approx(t.auc_roc) for t in trials} == {k: area(v) for k, v in curves.items()}


@pytest.mark.parametrize("split", ["validation", "test"])
def test_tuned_reports_count_every_row_of_their_split(spark, root, split):
    r = getattr(study, f"tuned_svm_{split}_report")(spark, root).first()
    rows = stored.read_splits(spark, study.stored_splits(spark, root), split)
    assert r.n_tp + r.n_fn == rows.where("label = 1").count()
    assert r.n_fp + r.n_tn == rows.where("label = 0").count()
    assert (r.n_tp + r.n_tn) / rows.count() == pytest.approx(r.accuracy)


def test_test_rows_change_no_fitted_model(spark, root, tmp_path):
    tuned = study.tuned_model(spark, root)
    rows = stored.read_splits(spark, tuned.splits_path)
    other = rows.withColumn("text", F.when(F.col("split") == "test", "other words").otherwise(F.col("text")))
    path = stored.write_splits(other.withColumn("label", F.when(F.col("split") == "test", 1 - F.col("label"))
                                                .otherwise(F.col("label"))), str(tmp_path / "splits"))
    search = study._search_folder(spark, root, tuned.splits_path)
    again = LinearSVCModel.load(os.path.join(study.refit_best(spark, path, search), "model"))
    _, model = tuned.load()
    assert again.coefficients.toArray() == pytest.approx(model.coefficients.toArray(), abs=1e-9)


def test_single_models_score_each_validation_review_once(spark, root):
    ids = {r.review_id for r in features.hash_split_reviews(spark, root).where("split = 'validation'").collect()}
    svm = models.train_linear_svm(spark, root).collect()
    tree = models.train_decision_tree(spark, root).collect()
    forest = models.train_random_forest(spark, root).collect()
    for scored in (svm, tree, forest):
        assert sorted(r.review_id for r in scored) == sorted(ids)
    assert all((r.score > 0) == (r.prediction == 1) for r in svm)
    assert all(r.raw_negative + r.raw_positive == pytest.approx(50) for r in forest)
    assert all((r.raw_positive > r.raw_negative) == (r.prediction == 1) for r in tree + forest)
    cells = models.validation_confusion_by_product(spark, root).collect()
    assert sum(c.n for c in cells) == len(ids)
    assert all(len(c) == 4 for c in by(cells, "product_id").values())
    assert sum(c.n for c in cells if c.label == c.prediction) == sum(r.label == r.prediction for r in svm)


def test_tree_rows_are_bounded_by_a_share_of_the_keys(spark):
    rows = spark.range(10_000).withColumnRenamed("id", "review_id")
    assert MO.tree_rows(rows).count() == 10_000
    assert 800 < MO.tree_rows(rows, max_rows=1_000).count() < 1_200


def test_weights_are_counts_times_training_idf(spark, root):
    idf = {r.bucket: r.idf for r in features.fit_idf_weights(spark, root).collect()}
    rows = features.tfidf_feature_vectors(spark, root).collect()
    assert {r.split for r in rows} == {"train", "validation", "test"}
    assert all(r.weight == pytest.approx(r.tf * idf[r.bucket]) for r in rows)


def test_study_of_exports_reports_each_model_on_the_ingested_rows(spark, root, tmp_path):
    exports, out = str(tmp_path / "exports"), str(tmp_path / "study")
    rows = tables.complete_reviews(spark, root).select("sentiment", "title", F.col("body").alias("text"))
    rows.write.csv(exports, header=True, quoteAll=True, escape='"')
    report = {(r.model, r.split): r for r in study.study_exports(spark, root, exports, out).collect()}
    compared = ("svm", "decision_tree", "random_forest", "naive_bayes", "tuned_svm")
    assert set(report) == {(m, "validation") for m in compared} | {("tuned_svm", "test")}
    splits = stored.read_splits(spark, f"{out}/splits")
    assert splits.count() == ingest.parse_exports(spark, exports).dropna().count() > 0
    sizes = {r.split: r["count"] for r in splits.groupBy("split").count().collect()}
    for (_, split), r in report.items():
        assert r.n_rows == sizes[split]
        assert all(0 <= r[c] <= 1 for c in ("auc_pr", "auc_roc", "weighted_f1", "accuracy"))
