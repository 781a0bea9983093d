"""Single-model jobs on hash-split model rows: train on train, score validation.

Training rows keep review copies (each copy counts); validation output has
one row per distinct review_id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.operators import features as FE
from tonality.operators import models as MO
from tonality.operators.lineage import pack, spread
from tonality.operators.trees import DecisionTree, RandomForest, grow_tree, tree_scores
from tonality.plans.features import model_rows
from tonality.sources import tables


# Rows per partition for iterative learners (one job per iteration).
ROWS_PER_ITERATIVE_PARTITION = 50_000


def _fit_and_score(spark: SparkSession, root: str, estimator, iterative: bool = False) -> DataFrame:
    rows = model_rows(spark, root, frozen=True)
    train = rows.where(F.col("split") == "train")
    fm = FE.fit_features(train)
    feats = fm.transform(train).select("review_id", "features", "label")
    feats = pack(feats, ROWS_PER_ITERATIVE_PARTITION) if iterative else spread(feats)
    train_f = feats.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = estimator.fit(train_f)
    finally:
        train_f.unpersist()
    valid = FE.distinct_rows(rows.where(F.col("split") == "validation"))
    return MO.scores(model, fm.transform(valid).select("review_id", "features", "label"), keep=["review_id"])


def train_linear_svm(spark: SparkSession, root: str) -> DataFrame:
    """Linear SVM (100 iterations, regularisation 0.1) scored on validation: class-1 margin and prediction."""
    s = _fit_and_score(spark, root, MO.linear_svm(), iterative=True)
    return s.select("review_id", "label", "score", "prediction")


def train_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """Decision tree (depth 10) scored on validation: leaf class counts and prediction."""
    s = _fit_and_score(spark, root, DecisionTree())
    return s.select("review_id", "label", "raw_negative", "raw_positive", "prediction")


def train_tree_on_all_rows(spark: SparkSession, root: str) -> DataFrame:
    """Decision tree (depth 10) grown on every training row, scored on validation: leaf class counts and prediction."""
    rows = model_rows(spark, root, frozen=True)
    train = rows.where(F.col("split") == "train")
    fm = FE.fit_features(train)
    nodes = grow_tree(spread(fm.transform(train).select("features", "label")))
    valid = FE.distinct_rows(rows.where(F.col("split") == "validation"))
    scored = tree_scores(nodes, fm.transform(valid).select("review_id", "features", "label"))
    return scored.select("review_id", "label", "raw_negative", "raw_positive", "prediction")


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (50 trees, depth 5) scored on validation: summed class shares and prediction."""
    s = _fit_and_score(spark, root, RandomForest())
    return s.select("review_id", "label", "raw_negative", "raw_positive", "prediction")


def validation_confusion_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of the linear SVM per product, zero cells included: four rows for each product.

    The four cells are counted in one aggregate, so a product with very many
    reviews is combined inside each task.
    """
    products = FE.distinct_rows(tables.complete_reviews(spark, root).select("review_id", "product_id"))
    scored = train_linear_svm(spark, root).join(products, "review_id")
    cells = [F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"),
                      F.count_if((F.col("label") == a) & (F.col("prediction") == b)).alias("n"))
             for a in (0.0, 1.0) for b in (0.0, 1.0)]
    return scored.groupBy("product_id").agg(F.array(*cells).alias("cells")).select("product_id", F.inline("cells"))
