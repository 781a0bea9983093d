"""Evaluation tables for scored, labelled rows, as distributed jobs.

Input rows carry a binary ``label`` (1.0 positive), a real ``score`` (higher
means more positive) and a ``prediction``. ``by`` columns compute one result
per model, split or any other group in the same job.

Curves are built per distinct score: rows are first reduced to one row per
(group, score) with positive and negative counts, then running totals over
descending score come from range-partitioned windows with per-range offsets
(``tonality.operators.ordered``), so no task holds a whole curve.

Areas follow the usual evaluator conventions: ROC is the trapezoid area with
tied scores forming one diagonal step; precision-recall is the trapezoid
area starting at recall 0 with the first point's precision (not average
precision). Both are null when a class is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.operators.ordered import ROWS_PER_RANGE, running_totals

# Group tables (one row per model or split) are broadcast below this size.
MAX_BROADCAST_GROUPS = 100_000


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_GROUPS else df


def _join_groups(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the group columns, null-safe; with no groups, attach the single totals row."""
    if not by:
        return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")
    cond = None
    r = right
    for g in by:
        r = r.withColumnRenamed(g, f"_r_{g}")
        c = F.col(g).eqNullSafe(F.col(f"_r_{g}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{g}" for g in by])


def score_counts(scored: DataFrame, score: str = "score", label: str = "label",
                 by: Sequence[str] = ()) -> DataFrame:
    """Positive and negative rows per group and distinct score."""
    pos = F.col(label) == 1.0
    return scored.groupBy(*by, F.col(score).alias("score")).agg(
        F.count(F.when(pos, 1)).alias("pos"), F.count(F.when(~pos | F.col(label).isNull(), 1)).alias("neg"))


def cumulative(scored: DataFrame, score: str = "score", label: str = "label",
               by: Sequence[str] = (), rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Per group and distinct score, descending: step, pos, neg, TP, FP, P and M.

    TP and FP count positive and negative rows scoring at or above the score.
    """
    counts = score_counts(scored, score, label, by)
    cum = running_totals(counts, order=[F.col("score").desc()], sums=["pos", "neg"], groups=list(by), index="step",
                         rows_per_range=rows_per_range)
    cum = cum.withColumnRenamed("cum_pos", "TP").withColumnRenamed("cum_neg", "FP")
    # Class totals are the last running totals of each group: read off the
    # pinned table, so the scored rows are not aggregated again.
    totals = _small(cum.groupBy(*by).agg(F.max("TP").alias("P"), F.max("FP").alias("M")))
    return _join_groups(cum, totals, by)


def _rate(num, den):
    return F.when(den > 0, num / den)


def roc_points(scored: DataFrame, score: str = "score", label: str = "label",
               by: Sequence[str] = ()) -> DataFrame:
    """ROC curve: the origin (step 0) and one point per distinct score, descending."""
    return roc_from_cumulative(cumulative(scored, score, label, by), by)


def roc_from_cumulative(cum: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ROC points from the per-score table of ``cumulative``."""
    points = cum.select(*by, F.col("step").cast("bigint"), F.col("score").cast("double").alias("threshold"),
                        _rate(F.col("FP").cast("double"), F.col("M")).alias("fpr"),
                        _rate(F.col("TP").cast("double"), F.col("P")).alias("tpr"))
    totals = cum.groupBy(*by).agg(F.first("P").alias("P"), F.first("M").alias("M"))
    origin = totals.select(*by, F.lit(0).cast("bigint").alias("step"), F.lit(None).cast("double").alias("threshold"),
                           F.when(F.col("M") > 0, F.lit(0.0)).alias("fpr"),
                           F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(points)


def pr_points(scored: DataFrame, score: str = "score", label: str = "label",
              by: Sequence[str] = ()) -> DataFrame:
    """Precision-recall curve: one point per distinct score, descending."""
    cum = cumulative(scored, score, label, by)
    return cum.select(*by, F.col("step").cast("bigint"), F.col("score").cast("double").alias("threshold"),
                      _rate(F.col("TP").cast("double"), F.col("P")).alias("recall"),
                      (F.col("TP") / (F.col("TP") + F.col("FP"))).cast("double").alias("precision"))


def _areas(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Trapezoid ROC and PR areas from per-point counts (pos, neg, TP, FP, P, M)."""
    tp, fp, pos, neg = (F.col(c).cast("double") for c in ("TP", "FP", "pos", "neg"))
    prec = tp / (tp + fp)
    prev_n = (tp - pos) + (fp - neg)
    prev_prec = F.when(prev_n > 0, (tp - pos) / prev_n).otherwise(prec)
    roc_part = neg * (tp - pos / 2.0)
    pr_part = pos * (prec + prev_prec) / 2.0
    agg = points.groupBy(*by).agg(
        F.sum(roc_part).alias("_roc"), F.sum(pr_part).alias("_pr"),
        F.first("P").alias("P"), F.first("M").alias("M"))
    ok = (F.col("P") > 0) & (F.col("M") > 0)
    return agg.select(*by,
                      F.when(ok, F.col("_pr") / F.col("P")).alias("auc_pr"),
                      F.when(ok, F.col("_roc") / (F.col("P").cast("double") * F.col("M"))).alias("auc_roc"))


def areas(scored: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = (),
          cum: DataFrame | None = None) -> DataFrame:
    """Exact AUC-PR and AUC-ROC per group; ``cum`` reuses a table from ``cumulative``."""
    return _areas(cumulative(scored, score, label, by) if cum is None else cum, by)


def auc_roc(scored: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    return areas(scored, score, label, by).select(*by, "auc_roc")


def auc_pr(scored: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    return areas(scored, score, label, by).select(*by, "auc_pr")


def binned_areas(scored: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = (),
                 num_bins: int = 1000) -> DataFrame:
    """Areas from a curve thinned to about ``num_bins`` points.

    Adjacent distinct scores are merged into runs of roughly equal row count;
    each run is one point. With at most ``num_bins`` distinct scores the
    areas are the exact ones.
    """
    cum = cumulative(scored, score, label, by)
    n_points = cum.groupBy(*by).agg(F.count(F.lit(1)).alias("_d"),
                                    F.first(F.col("P") + F.col("M")).alias("_n"))
    cum = _join_groups(cum, _small(n_points), by)
    rows_before = (F.col("TP") + F.col("FP") - F.col("pos") - F.col("neg")).cast("double")
    group = F.when(F.col("_d") <= num_bins, F.col("step")).otherwise(
        F.floor(rows_before * num_bins / F.col("_n")))
    runs = (cum.withColumn("_run", group).groupBy(*by, "_run")
               .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
                    F.max("TP").alias("TP"), F.max("FP").alias("FP"),
                    F.first("P").alias("P"), F.first("M").alias("M")))
    return _areas(runs, by)


def confusion_counts(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                     by: Sequence[str] = ()) -> DataFrame:
    """Rows per (label, prediction) over the group's axis values, zero cells included.

    The axis values of a group are the distinct values of label and
    prediction together, taken from that group's rows.
    """
    counts = (pred.groupBy(*by, F.col(label).cast("double").alias("label"),
                           F.col(prediction).cast("double").alias("prediction"))
              .agg(F.count(F.lit(1)).alias("n")))
    axis = counts.select(*by, F.explode(F.array("label", "prediction")).alias("label")).distinct()
    grid = _join_groups(axis, axis.withColumnRenamed("label", "prediction"), by)
    cells = _join_groups(grid, counts, [*by, "label", "prediction"], "left")
    return cells.select(*by, "label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def weighted_f1(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                by: Sequence[str] = ()) -> DataFrame:
    """F1 per true class averaged by class share; a never-predicted class has precision 0."""
    counts = pred.groupBy(*by, F.col(label).alias("c"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    actual = counts.groupBy(*by, "c").agg(F.sum("n").alias("actual"),
                                          F.sum(F.when(F.col("c") == F.col("p"), F.col("n")).otherwise(0)).alias("tp"))
    predicted = counts.groupBy(*by, F.col("p").alias("c")).agg(F.sum("n").alias("predicted"))
    per_class = _join_groups(actual, predicted, [*by, "c"], "left")
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.col("tp") / F.col("actual")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    per_class = per_class.withColumn("f1", f1)
    total = per_class.groupBy(*by).agg(F.sum("actual").alias("_n"))
    return (_join_groups(per_class, total, by).groupBy(*by)
            .agg(F.sum(F.col("f1") * F.col("actual") / F.col("_n")).alias("weighted_f1")))


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction",
             by: Sequence[str] = ()) -> DataFrame:
    """Share of rows whose prediction equals the label (null for no rows)."""
    hit = (F.col(prediction) == F.col(label)).cast("double")
    return pred.groupBy(*by).agg(F.avg(hit).alias("accuracy"))


def summary(scored: DataFrame, score: str = "score", label: str = "label", prediction: str = "prediction",
            by: Sequence[str] = (), cum: DataFrame | None = None) -> DataFrame:
    """AUC-PR, AUC-ROC, weighted F1 and accuracy per group.

    ``cum`` reuses a table from ``cumulative`` (for instance one also used
    for ROC points) instead of computing it again.
    """
    a = areas(scored, score, label, by, cum)
    f = weighted_f1(scored, label, prediction, by)
    acc = accuracy(scored, label, prediction, by)
    return (_join_groups(_join_groups(a, f, by), acc, by)
            .select(*by, "auc_pr", "auc_roc", "weighted_f1", "accuracy"))


def quantiles(df: DataFrame, column: str, probabilities: Sequence[float], accuracy_: int = 10_000) -> DataFrame:
    """Approximate quantiles (values of the column) with rank error about 1/accuracy of the rows.

    A mergeable sketch aggregate: each task summarises its rows, then the
    summaries are merged, so no task sees all the values.
    """
    probs = [float(p) for p in probabilities]
    q = df.agg(F.percentile_approx(column, probs, accuracy_).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("value").cast("double").alias("value"))
