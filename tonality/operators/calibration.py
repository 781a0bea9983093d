"""Probabilities from a classifier's raw scores, by isotonic regression."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(c) -> Column:
    """Whether a number is neither null nor NaN nor infinite."""
    return F.coalesce(F.abs(F.col(c)) < float("inf"), F.lit(False))


def with_probability(scored: DataFrame, fit_on: Column, score: str = "score", label: str = "label", out: str = "probability") -> DataFrame:
    """Add the probability of label 1, which never falls as the score rises.

    It is the rising function with the least squared error on the rows where
    ``fit_on`` holds, linear between their scores and level beyond them. Scores
    that are not finite take no part and get null, as do all without rows to fit.
    """
    y = F.when(F.col(label) == 1, 1.0).otherwise(0.0)
    train = scored.where(fit_on & finite(score)).select(F.col(score).alias("_score"), y.alias("_y"))
    if train.isEmpty():
        return scored.withColumn(out, F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="_score", labelCol="_y", predictionCol="_p").fit(train)
    found = model.transform(scored.withColumn("_score", F.when(finite(score), F.col(score)).otherwise(0.0)))
    return found.withColumn(out, F.when(finite(score), F.col("_p"))).drop("_score", "_p")


def calibration_error(scored: DataFrame, label: str = "label", probability: str = "probability", bins: int = 10) -> DataFrame:
    """n_rows and ``calibration_error``: how far probabilities are from the share of positive rows, on average over rows, by tenths."""
    rows = scored.where(F.col(probability).isNotNull())
    tenth = F.least(F.floor(F.col(probability) * bins), F.lit(bins - 1))
    gap = F.abs(F.sum(F.when(F.col(label) == 1, 1.0).otherwise(0.0) - F.col(probability)))
    by_tenth = rows.groupBy(tenth.alias("tenth")).agg(F.count(F.lit(1)).alias("n"), gap.alias("gap"))
    return by_tenth.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.try_divide(F.sum("gap"), F.sum("n")).alias("calibration_error"))
