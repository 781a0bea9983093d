"""Classifier training and batch scoring with Spark ML.

All four learners train distributed over cached feature vectors; every fit
sees training rows only. Scoring adds the model's raw class scores as plain
columns (``raw_negative``, ``raw_positive``) and ``score``, the class-1 raw
score used to rank rows for ROC and precision-recall curves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonality.operators import trees

SEED = 42
# Spark ML's own trees are fitted on about so many labelled rows at most: it holds a
# bin of each of the 50,000 features for every row while it grows a tree.
MAX_TREE_ROWS = 1_000_000


def linear_svm(max_iter: int = 100, reg_param: float = 0.1, **params) -> LinearSVC:
    """Hinge loss with L2; tolerance 1e-6, intercept and standardisation on, threshold 0 by default."""
    return LinearSVC(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param, **params)


def decision_tree(max_depth: int = 10, seed: int = SEED) -> DecisionTreeClassifier:
    """Gini impurity, 32 bins."""
    return DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth, seed=seed)


def random_forest(num_trees: int = 50, max_depth: int = 5, subset: str = "auto",
                  seed: int = SEED) -> RandomForestClassifier:
    """Bootstrap samples, Gini, 32 bins, square root of the features per split."""
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                  maxDepth=max_depth, featureSubsetStrategy=subset, seed=seed)


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial naive Bayes on TF-IDF weights."""
    return NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=smoothing)


# Spark ML's tree learners, which take their rows from ``tree_rows``.
TREES = (DecisionTreeClassifier, RandomForestClassifier)


def default_estimators() -> dict:
    """The four compared models with their study settings; the trees count sparse entries, so all rows teach them."""
    return {"svm": linear_svm(), "decision_tree": trees.DecisionTree(),
            "random_forest": trees.RandomForest(seed=SEED), "naive_bayes": naive_bayes()}


def class_score(column: str = "rawPrediction", index: int = 1):
    """One class's score from a model's score vector; most models but the SVM also have a ``probability`` column."""
    return vector_to_array(F.col(column))[index]


def scores(model, df: DataFrame, keep: Sequence[str] = (), rank_by: str = "rawPrediction") -> DataFrame:
    """Raw class scores, class-1 score (from the vector ``rank_by``) and prediction of every row of ``df``."""
    return model.transform(df).select(
        *keep, F.col("label").cast("double").alias("label"),
        class_score(index=0).alias("raw_negative"), class_score().alias("raw_positive"), class_score(rank_by).alias("score"),
        F.col("prediction").cast("double").alias("prediction"))


def tree_rows(train: DataFrame, max_rows: int = MAX_TREE_ROWS, key: str = "review_id") -> DataFrame:
    """Training rows for a tree of Spark ML: all of them, or a share drawn by the hash of their key that gives about ``max_rows``."""
    share = max_rows / max(1, train.count())
    return train if share >= 1 else train.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def fit_all(estimators: Mapping[str, object], train: DataFrame, parallelism: int = 4,
            inputs: Mapping[str, DataFrame] | None = None) -> dict:
    """Fit several estimators on the same cached training rows, a few at a time.

    Each fit is a sequence of distributed jobs; running a few concurrently
    keeps the cluster busy while one fit waits on its driver-side step.
    ``inputs`` gives an estimator another copy of the rows (for instance
    packed into fewer partitions for an iterative learner).
    """
    names = list(estimators)
    inputs = inputs or {}
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(names)))) as pool:
        fitted = list(pool.map(lambda n: estimators[n].fit(inputs.get(n, train)), names))
    return dict(zip(names, fitted))


def svm_from_params(row: Mapping) -> LinearSVC:
    """A linear SVM from a parameter row (reg_param, max_iter, tol, fit_intercept, standardization)."""
    return LinearSVC(featuresCol="features", labelCol="label", regParam=float(row["reg_param"]),
                     maxIter=int(row["max_iter"]), tol=float(row["tol"]),
                     fitIntercept=bool(row["fit_intercept"]), standardization=bool(row["standardization"]))


def mark_best(trials: DataFrame, metric: str = "auc_roc", trial: str = "trial_id", out: str = "is_best") -> DataFrame:
    """Flag the trial with the highest metric; the lowest trial id wins a tie.

    The trials table has one row per candidate setting, so the ordering
    window runs over a short, fixed list.
    """
    best = Window.orderBy(F.col(metric).desc_nulls_last(), F.col(trial).asc())
    return trials.withColumn(out, F.row_number().over(best) == 1)
