"""The linear SVM judged on reviews that it never learned from: of later years, and of other texts."""

from __future__ import annotations

import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions.columns import utc_date
from tonality.operators import features as FE
from tonality.operators import metrics as M
from tonality.operators import models as MO
from tonality.operators.lineage import freeze, pack, run_folder
from tonality.plans.preprocess import model_table
from tonality.plans.study import ROWS_PER_FIT_PARTITION
from tonality.sources import stored, tables

PARTS = 5


def scores_apart(rows: DataFrame, turns: Mapping[int, tuple[Column, Column]], name: str, parallelism: int = 4) -> DataFrame:
    """For each turn, fit the SVM and its features where the first condition holds and score the rows of the second.

    Returns the scores of all turns with the turn's number in the column ``name``.
    Every turn must have rows of both labels to learn from.
    """

    def take(turn: int) -> DataFrame:
        learn, judge = turns[turn]
        features = FE.fit_features(rows.where(learn))
        train = pack(features.transform(rows.where(learn)).select("features", "label"), ROWS_PER_FIT_PARTITION).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            model = MO.linear_svm().fit(train)
        finally:
            train.unpersist()
        return freeze(MO.scores(model, features.transform(rows.where(judge)), keep=["review_id"]).withColumn(name, F.lit(turn)))

    with ThreadPoolExecutor(parallelism) as pool:
        return reduce(DataFrame.unionByName, pool.map(take, turns))


def backtest_years(rows: DataFrame) -> DataFrame:
    """One row per year of ``rows`` (review_id, text, label, year) but the first: how a model of all earlier rows does on it.

    Areas are null for a year with one label only, and all metrics are if the
    earlier rows have one label only.
    """
    found = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("bigint").alias("n_positive")).orderBy("year").collect()
    years, turns, n, n_positive = [], {}, 0, 0
    for r in found:  # one for each calendar year
        if n:
            years.append((r["year"], n, r["n"], 0 < r["n_positive"] < r["n"]))
            if 0 < n_positive < n:
                turns[r["year"]] = F.col("year") < r["year"], F.col("year") == r["year"]
        n, n_positive = n + r["n"], n_positive + r["n_positive"]
    counts = rows.sparkSession.createDataFrame(years, "year int, n_train bigint, n_test bigint, both boolean")
    metrics = ("auc_pr", "auc_roc", "weighted_f1", "accuracy")
    if not turns:
        return counts.select("year", "n_train", "n_test", *(F.lit(None).cast("double").alias(m) for m in metrics))
    judged = counts.join(M.summary(scores_apart(rows, turns, "year"), by=["year"]), "year", "left")
    areas = [F.when(F.col("both"), F.col(m)).alias(m) for m in metrics[:2]]
    return judged.select("year", "n_train", "n_test", *areas, *metrics[2:])


def yearly_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How the linear SVM, trained on all reviews before a year, does on that year's; a report is stored for each year."""
    reviews = tables.complete_reviews(spark, root).where("posted_at is not null").withColumn("year", F.year(utc_date("posted_at")))
    rows = model_table(reviews, tables.stop_words(spark, root), carry=("year",)).withColumn("label", F.col("label").cast("double"))
    found = freeze(backtest_years(freeze(rows)))
    stored.write_report(found, os.path.join(run_folder(spark, "backtest"), "metrics"), partition_by="year")
    return found


def scores_by_others(rows: DataFrame, parts: int = PARTS, seed: int = MO.SEED) -> DataFrame:
    """Score each of ``rows`` (review_id, text, label) by a model that never saw its text.

    A seeded hash deals the texts into parts; each part is scored by a model of
    the others. Equal texts share a part, and so a score.
    """
    dealt = freeze(rows.withColumn("part", F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(parts)).cast("int")))
    return scores_apart(dealt, {i: (F.col("part") != i, F.col("part") == i) for i in range(parts)}, "part")


def suspected_label_errors(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose label contradicts their text, by models that were not trained on it; all scores are stored beside."""
    reviews = FE.distinct_rows(tables.complete_reviews(spark, root))
    rows = model_table(reviews, tables.stop_words(spark, root)).withColumn("label", F.col("label").cast("double"))
    folder = os.path.join(run_folder(spark, "label-errors"), "scores")
    stored.write_table(scores_by_others(rows).select("review_id", "label", "score", "prediction"), folder)
    return spark.read.parquet(folder).where("prediction != label")
