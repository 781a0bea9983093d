"""The sentiment study: stored splits, model comparison, SVM tuning and scoring.

Stages hand over through stored tables. A log of finished stages names the
newest output made from the tables as they are, so each stage can start after a
stop, in another session too, without repeating the stages before it:

1. ``store_splits``: preprocess complete reviews into model rows and store
   them partitioned by split (a seeded random 60/20/20 draw per row, taken
   next to the scan; the stored table then fixes it for every later stage).
2. ``compare_models``: reload the splits, fit TF-IDF on train only, train the
   four classifiers on train and report validation metrics, ROC points and
   confusion counts per model.
3. ``search_svm``: fit one linear SVM per candidate setting on train, score
   validation and mark the best setting (highest AUC-ROC, lowest trial id).
4. ``tuned_model``: refit the winner on train only and save it; later stages
   load it. The test split is only ever transformed, never fitted on.
5. ``score_reviews``: predict unlabelled reviews with the tuned model.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVCModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions.columns import class_name
from tonality.operators import features as FE
from tonality.operators import metrics as M
from tonality.operators import models as MO
from tonality.operators import words as W
from tonality.operators.lineage import freeze, pack, run_folder, spread
from tonality.operators.split import hash_split, random_split
from tonality.plans import ingest
from tonality.plans.preprocess import model_table
from tonality.sources import stages, stored, tables

# Stored metric reports, read back with a fixed schema (null metrics are omitted in JSON).
METRICS_SCHEMA = "auc_pr double, auc_roc double, weighted_f1 double, accuracy double"


def store_splits(spark: SparkSession, root: str, out: str | None = None, method: str = "random",
                 seed: int = 42, reviews: DataFrame | None = None) -> str:
    """Preprocess complete reviews and store train, validation and test; returns the folder.

    ``reviews`` default to the review store's.

    ``method="random"`` draws each row's split with a seeded uniform number
    (copies of a review may land in different splits); ``"hash"`` derives it
    from review_id, so copies stay together and runs agree row for row.
    """
    out = out or run_folder(spark, "splits")
    reviews = tables.reviews(spark, root) if reviews is None else reviews
    split = random_split(seed) if method == "random" else hash_split("review_id", seed)
    rows = model_table(reviews.withColumn("split", split), tables.stop_words(spark, root), carry=("split",))
    stored.write_splits(rows, out)
    return out


def _reviews_version(spark: SparkSession, root: str) -> str:
    return stages.input_version(spark, root, ["reviews", "stop_words"])


def stored_splits(spark: SparkSession, root: str) -> str:
    """Folder of the newest stored splits of these tables; they are made now if there are none."""
    return stages.reuse(spark, "splits", _reviews_version(spark, root), lambda: store_splits(spark, root))


def preprocess_and_store_splits(spark: SparkSession, root: str) -> DataFrame:
    """Stored model rows: text, label, sentiment, class_name and split. Later stages read these instead of earlier ones."""
    path = stages.renew(spark, "splits", _reviews_version(spark, root), lambda: store_splits(spark, root))
    return stored.read_splits(spark, path).select("text", "label", "sentiment", "class_name", "split")


@dataclass
class Prepared:
    """Fitted feature pipeline and cached feature rows of each split."""
    features: PipelineModel
    splits: dict[str, DataFrame]
    path: str

    def release(self) -> None:
        for df in self.splits.values():
            df.unpersist()


# Rows per partition of cached feature vectors when many fits share them.
ROWS_PER_FIT_PARTITION = 50_000


def prepare(spark: SparkSession, path: str, names=("train", "validation", "test"),
            rows_per_partition: int | None = None, train_share: float = 1.0) -> Prepared:
    """Reload stored splits, fit TF-IDF on train only and cache every split's features.

    By default the rows are spread over the cluster, for fits that parallelise
    within one model. With ``rows_per_partition`` they are packed into as few
    partitions as their size needs, for searches that run many fits at once.
    A ``train_share`` below 1 takes only that share of the training rows, drawn at random.
    """
    data = stored.read_splits(spark, path).withColumn("label", F.col("label").cast("double"))
    if train_share < 1:
        data = freeze(data.withColumn("_draw", F.rand(MO.SEED)).where((F.col("split") != "train") | (F.col("_draw") < train_share)).drop("_draw"))
    train = data.where(F.col("split") == "train")
    fm = FE.fit_features(train)
    splits = {}
    for name in names:
        rows = data.where(F.col("split") == name)
        feats = fm.transform(rows).select("review_id", "features", "label")
        feats = pack(feats, rows_per_partition) if rows_per_partition else spread(feats)
        splits[name] = feats.persist(StorageLevel.MEMORY_AND_DISK)
    return Prepared(fm, splits, path)


def scores_by_model(models: dict, rows: DataFrame, key: str) -> DataFrame:
    """Every model's scores of the same rows, its name in the column ``key``."""
    out = None
    for name, m in models.items():
        s = MO.scores(m, rows, keep=["review_id"]).withColumn(key, F.lit(name))
        out = s if out is None else out.unionByName(s)
    return out


@dataclass
class Comparison:
    metrics: DataFrame
    scores: DataFrame
    roc: DataFrame
    confusion: DataFrame
    folder: str


def compare_models(spark: SparkSession, root: str, splits_path: str | None = None,
                   out: str | None = None, estimators: dict | None = None) -> Comparison:
    """Fit the models on train, report validation metrics per model and store the reports.

    ``estimators`` maps names to classifiers; by default the four study models
    (linear SVM, decision tree, random forest, naive Bayes), which learn from all
    rows. Spark ML's own trees get a bounded number of rows (``tree_rows``). The
    validation scores are stored beside the reports.
    """
    path = splits_path or stored_splits(spark, root)
    out = out or run_folder(spark, "comparison")
    scored, _ = validation_scores(spark, path, estimators)
    cum = freeze(M.cumulative(scored, by=["model"]))
    metrics = M.summary(scored, by=["model"], cum=cum)
    roc = M.roc_from_cumulative(cum, by=["model"])
    confusion = M.confusion_counts(scored, by=["model"])
    stored.write_report(metrics, os.path.join(out, "metrics"), partition_by="model")
    stored.write_table(scored, os.path.join(out, "validation_scores"))
    stored.write_table(roc, os.path.join(out, "validation_roc_points"))
    stored.write_table(confusion, os.path.join(out, "validation_confusion"))
    return read_comparison(spark, out)


def validation_scores(spark: SparkSession, path: str, estimators: dict | None = None, train_share: float = 1.0) -> tuple[DataFrame, int]:
    """Every model's scores of the stored validation rows, and the number of training rows behind them.

    Below 1, ``train_share`` draws that share of the training rows, the same for
    every model; features are fitted on them too.
    """
    prep = prepare(spark, path, names=("train", "validation"), train_share=train_share)
    # The SVM runs one small job per iteration: give it the rows packed by size.
    packed = pack(prep.splits["train"], ROWS_PER_FIT_PARTITION).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        chosen = estimators or MO.default_estimators()
        inputs = {n: packed for n, e in chosen.items() if isinstance(e, MO.LinearSVC)}
        inputs |= {n: MO.tree_rows(prep.splits["train"]) for n, e in chosen.items() if isinstance(e, MO.TREES)}
        fitted = MO.fit_all(chosen, prep.splits["train"], inputs=inputs)
        scored = freeze(scores_by_model(fitted, prep.splits["validation"], "model"))
        n_train = prep.splits["train"].count()
    finally:
        packed.unpersist()
        prep.release()
    return scored, n_train


def read_comparison(spark: SparkSession, out: str) -> Comparison:
    """The stored reports of one comparison."""
    metrics = spark.read.schema(METRICS_SCHEMA + ", model string").json(os.path.join(out, "metrics"))
    return Comparison(metrics.select("model", "auc_pr", "auc_roc", "weighted_f1", "accuracy"),
                      spark.read.parquet(os.path.join(out, "validation_scores")),
                      spark.read.parquet(os.path.join(out, "validation_roc_points")),
                      spark.read.parquet(os.path.join(out, "validation_confusion")), out)


def model_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """Validation AUC-PR, AUC-ROC, weighted F1 and accuracy of the four models, trained anew on the stored splits."""
    splits = stored_splits(spark, root)
    folder = stages.renew(spark, "comparison", splits, lambda: compare_models(spark, root, splits).folder)
    return read_comparison(spark, folder).metrics


def last_comparison(spark: SparkSession, root: str) -> Comparison:
    """The newest comparison on the stored splits; it is made now if there is none."""
    splits = stored_splits(spark, root)
    return read_comparison(spark, stages.reuse(
        spark, "comparison", splits, lambda: compare_models(spark, root, splits).folder))


def validation_roc_points_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Validation ROC points of each compared model."""
    return last_comparison(spark, root).roc.select("model", "step", "threshold", "fpr", "tpr")


def validation_confusion_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Validation confusion counts of each compared model, zero cells included."""
    return last_comparison(spark, root).confusion.select("model", "label", "prediction", "n")


def search_svm(spark: SparkSession, root: str, splits_path: str | None = None, out: str | None = None,
               parallelism: int = 8, candidates_table: DataFrame | None = None,
               estimator_from_row=MO.svm_from_params) -> DataFrame:
    """Fit one model per candidate setting and record its validation AUC-ROC.

    Candidates default to the ``svm_param_sets`` table and the linear SVM;
    any table with a ``trial_id`` and a function building an estimator from
    one of its rows can be searched the same way. The candidates are a
    short table, fitted a few at a time; all validation scores are
    evaluated in one grouped job. The best trial has the highest AUC-ROC,
    the lowest trial_id among ties. The trials' validation ROC points are
    stored beside the result.
    """
    path = splits_path or stored_splits(spark, root)
    out = out or run_folder(spark, "svm-search")
    params = candidates_table if candidates_table is not None else tables.svm_param_sets(spark, root)
    candidates = {int(r["trial_id"]): r.asDict() for r in params.collect()}
    prep = prepare(spark, path, names=("train", "validation"), rows_per_partition=ROWS_PER_FIT_PARTITION)
    try:
        estimators = {t: estimator_from_row(p) for t, p in candidates.items()}
        fitted = MO.fit_all(estimators, prep.splits["train"], parallelism=parallelism)
        scored = scores_by_model(fitted, prep.splits["validation"], "trial_id")
        scored = freeze(scored.withColumn("trial_id", F.col("trial_id").cast("int")))
    finally:
        prep.release()
    cum = freeze(M.cumulative(scored, by=["trial_id"]))
    auc = M.areas(scored, by=["trial_id"], cum=cum).select("trial_id", "auc_roc")
    stored.write_table(M.roc_from_cumulative(cum, by=["trial_id"]), os.path.join(out, "validation_roc_points"))
    trials = MO.mark_best(params.join(auc, "trial_id", "left")).select(*params.columns, "auc_roc", "is_best")
    stored.write_table(trials, os.path.join(out, "trials"))
    result = spark.read.parquet(os.path.join(out, "trials"))
    stored.write_report(result.where("is_best"), os.path.join(out, "best_parameters"))
    return result


def svm_random_search(spark: SparkSession, root: str) -> DataFrame:
    """Validation AUC-ROC of every candidate SVM setting, the best one marked."""
    return spark.read.parquet(os.path.join(_search_folder(spark, root, stored_splits(spark, root), stages.renew), "trials"))


def svm_search_trial_curves(spark: SparkSession, root: str) -> DataFrame:
    """Validation ROC points of every candidate SVM setting, from the newest search."""
    folder = _search_folder(spark, root, stored_splits(spark, root))
    return spark.read.parquet(os.path.join(folder, "validation_roc_points"))


def _search_version(spark: SparkSession, root: str, splits: str) -> str:
    return f"{splits} {stages.input_version(spark, root, ['svm_param_sets'])}"


def _search_folder(spark: SparkSession, root: str, splits: str, take=stages.reuse) -> str:
    """Output of the newest search on these splits and settings, or, with ``stages.renew``, of a new one."""
    def search() -> str:
        out = run_folder(spark, "svm-search")
        search_svm(spark, root, splits_path=splits, out=out)
        return out

    return take(spark, "svm-search", _search_version(spark, root, splits), search)


@dataclass
class Tuned:
    features_path: str
    model_path: str
    splits_path: str
    folder: str

    def load(self) -> tuple[PipelineModel, LinearSVCModel]:
        return PipelineModel.load(self.features_path), LinearSVCModel.load(self.model_path)


def tuned_model(spark: SparkSession, root: str, splits_path: str | None = None) -> Tuned:
    """The best setting of the newest search, refitted on train only; later calls find the saved model."""
    path = splits_path or stored_splits(spark, root)
    search = _search_folder(spark, root, path)
    out = stages.reuse(spark, "tuned-svm", search, lambda: refit_best(spark, path, search))
    return Tuned(os.path.join(out, "features"), os.path.join(out, "model"), path, out)


def refit_best(spark: SparkSession, path: str, search: str) -> str:
    """Refit the best setting of a stored search on the training split and save it with its features."""
    out = run_folder(spark, "tuned-svm")
    best = spark.read.parquet(os.path.join(search, "trials")).where("is_best").first().asDict()
    # Same packing as the search, so the refit repeats the winning trial's fit.
    prep = prepare(spark, path, names=("train",), rows_per_partition=ROWS_PER_FIT_PARTITION)
    try:
        model = MO.svm_from_params(best).fit(prep.splits["train"])
    finally:
        prep.release()
    prep.features.write().save(os.path.join(out, "features"))
    model.write().save(os.path.join(out, "model"))
    return out


def _report(spark: SparkSession, tuned: Tuned, split: str, name: str) -> DataFrame:
    features, model = tuned.load()
    rows = stored.read_splits(spark, tuned.splits_path, split).withColumn("label", F.col("label").cast("double"))
    feats = spread(features.transform(rows).select("review_id", "features", "label"))
    scored = freeze(MO.scores(model, feats, keep=["review_id"]))
    cum = freeze(M.cumulative(scored))
    summary = M.summary(scored, cum=cum)
    cells = M.confusion_counts(scored)
    counts = cells.agg(
        *[F.sum(F.when((F.col("label") == l) & (F.col("prediction") == p), F.col("n")).otherwise(0))
          .cast("bigint").alias(c)
          for c, l, p in (("n_tp", 1.0, 1.0), ("n_fp", 0.0, 1.0), ("n_tn", 0.0, 0.0), ("n_fn", 1.0, 0.0))])
    report = summary.withColumn("_one", F.lit(1)).join(counts.withColumn("_one", F.lit(1)), "_one").drop("_one")
    folder = run_folder(spark, name)
    stored.write_report(report, os.path.join(folder, "metrics"))
    stored.write_table(M.roc_from_cumulative(cum), os.path.join(folder, "roc_points"))
    stored.write_table(cells, os.path.join(folder, "confusion"))
    schema = METRICS_SCHEMA + ", n_tp bigint, n_fp bigint, n_tn bigint, n_fn bigint"
    return spark.read.schema(schema).json(os.path.join(folder, "metrics")).select(
        "auc_pr", "auc_roc", "weighted_f1", "accuracy", "n_tp", "n_fp", "n_tn", "n_fn")


def tuned_svm_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Validation metrics and confusion counts of the refitted best SVM."""
    return _report(spark, tuned_model(spark, root), "validation", "validation-report")


def tuned_svm_test_report(spark: SparkSession, root: str) -> DataFrame:
    """Test metrics and confusion counts of the refitted best SVM; test rows are only scored."""
    return _report(spark, tuned_model(spark, root), "test", "test-report")


def _svm_predictions(features: PipelineModel, model: LinearSVCModel, rows: DataFrame) -> DataFrame:
    feats = features.transform(rows).select("review_id", "features")
    margin = F.col("_raw")[1]
    scored = model.transform(feats).withColumn("_raw", vector_to_array(F.col("rawPrediction")))
    return scored.select("review_id", margin.alias("score"),
                         F.when(margin > 0, 1.0).otherwise(0.0).alias("prediction"),
                         F.when(margin > 0, F.lit("Positive")).otherwise(F.lit("Negative")).alias("class_name"))


def pending_model_rows(reviews: DataFrame, stop_words) -> DataFrame:
    """Unlabelled reviews preprocessed like the model table; a missing title or body counts as empty."""
    filled = reviews.select("review_id", F.coalesce("title", F.lit("")).alias("title"),
                            F.coalesce("body", F.lit("")).alias("body"), F.lit(0).alias("sentiment"))
    return model_table(filled, stop_words).select("review_id", "text")


def score_reviews(spark: SparkSession, tuned: Tuned, reviews: DataFrame, stop_words) -> DataFrame:
    """Predict reviews with the tuned SVM: review_id, score (class-1 margin), prediction, class_name."""
    features, model = tuned.load()
    return _svm_predictions(features, model, pending_model_rows(reviews, stop_words))


def score_pending_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Predict every pending review with the tuned SVM and store the predictions."""
    tuned = tuned_model(spark, root)
    preds = score_reviews(spark, tuned, tables.pending_reviews(spark, root), tables.stop_words(spark, root))
    out = os.path.join(tuned.folder, f"predictions-{os.urandom(4).hex()}")
    stored.write_table(preds, out)
    return spark.read.parquet(out)


def as_reviews(records: DataFrame) -> DataFrame:
    """Ingested export records as reviews; a hash of the text stands in for the key that exports lack."""
    return records.select(F.xxhash64("title", "text").alias("review_id"), "sentiment", "title", F.col("text").alias("body"))


def study_exports(spark: SparkSession, root: str, exports: str, out: str | None = None) -> DataFrame:
    """The study on raw CSV exports, with no other review data: one row per reported model and split.

    Ingests the exports of one folder, stores their class distribution and top
    words, splits them, compares the four models on validation, tunes the SVM
    and reports it on validation and test. ``root`` holds the stop words and
    the candidate settings. Every stage is stored under ``out``.
    """
    out = out or run_folder(spark, "study")
    reviews = as_reviews(ingest.ingest_exports(spark, exports, os.path.join(out, "ingested_reviews")))
    classes = reviews.groupBy(class_name("sentiment").alias("class_name")).agg(F.count(F.lit(1)).alias("n_reviews"))
    stored.write_report(classes, os.path.join(out, "class_distribution"))
    words = W.count_words(W.review_words(W.labelled(reviews), tables.stop_words(spark, root)))
    stored.write_report(W.top_k(words, by=["class_name"]), os.path.join(out, "top_words"))
    path = store_splits(spark, root, os.path.join(out, "splits"), reviews=reviews)
    compared = compare_models(spark, root, splits_path=path, out=os.path.join(out, "comparison"))
    tuned = tuned_model(spark, root, splits_path=path)
    metrics = ["n_rows", "auc_pr", "auc_roc", "weighted_f1", "accuracy"]
    n_rows = compared.confusion.groupBy("model").agg(F.sum("n").alias("n_rows"))
    report = compared.metrics.join(n_rows, "model").select("model", F.lit("validation").alias("split"), *metrics)
    for split in ("validation", "test"):
        found = _report(spark, tuned, split, f"{split}-report").withColumn("n_rows", F.expr("n_tp + n_fp + n_tn + n_fn"))
        report = report.unionByName(found.select(F.lit("tuned_svm").alias("model"), F.lit(split).alias("split"), *metrics))
    stored.write_table(report, os.path.join(out, "summary"))
    return spark.read.parquet(os.path.join(out, "summary"))


def full_study(spark: SparkSession, root: str, exports: str) -> DataFrame:
    """The study on raw CSV exports, whose tuned SVM then predicts the pending reviews, in one submission."""
    out = run_folder(spark, "study")
    report = study_exports(spark, root, exports, out)
    tuned = tuned_model(spark, root, splits_path=os.path.join(out, "splits"))
    predicted = score_reviews(spark, tuned, tables.pending_reviews(spark, root), tables.stop_words(spark, root))
    stored.write_table(predicted, os.path.join(out, "pending_predictions"))
    return report
