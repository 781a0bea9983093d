"""Multinomial naive Bayes on TF-IDF weights, in closed form as SQL aggregates.

With smoothing s, classes C and F buckets:

* log_prior_c = ln((n_c + s) / (N + s * |C|))
* log_likelihood_cj = ln((w_cj + s) / (w_c + s * F))

where n_c counts training rows of class c, w_cj sums bucket j's weight over
them and w_c sums w_cj over buckets. Since a weight is tf * idf and idf
depends on the bucket alone, w_cj = idf_j * (summed tf of class c in j): one
aggregate over the training rows' hashed term counts. These are the same
parameters Spark ML's ``NaiveBayes`` fits on the TF-IDF vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonality.operators.features import MAX_BROADCAST_BUCKETS, NUM_FEATURES, term_frequencies

CLASSES = (0, 1)


def fit(train: DataFrame, idf: DataFrame, label: str = "label", terms: str = "terms",
        num_features: int = NUM_FEATURES, smoothing: float = 1.0,
        classes: Sequence[int] = CLASSES) -> DataFrame:
    """Parameters per class and bucket: label, bucket, log_prior, log_likelihood."""
    spark = train.sparkSession
    k = len(classes)
    n_rows = train.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n_c"))
    tf = (term_frequencies(train.withColumn("_label", F.col(label).cast("int")), key="_label", terms=terms,
                           num_features=num_features)
          .groupBy(F.col("_label").alias("label"), "bucket").agg(F.sum("tf").alias("tf_sum")))
    idf_small = idf.select("bucket", "idf")
    if num_features <= MAX_BROADCAST_BUCKETS:
        idf_small = F.broadcast(idf_small)
    w = tf.join(idf_small, "bucket").select("label", "bucket", (F.col("tf_sum") * F.col("idf")).alias("w"))
    grid = spark.range(k * num_features).select(
        F.element_at(F.array(*[F.lit(c) for c in classes]), (F.col("id") / num_features).cast("int") + 1).alias("label"),
        (F.col("id") % num_features).cast("int").alias("bucket"))
    cells = grid.join(w, ["label", "bucket"], "left").withColumn("w", F.coalesce("w", F.lit(0.0)))
    class_rows = spark.createDataFrame([(c,) for c in classes], "label int").join(n_rows, "label", "left") \
        .withColumn("n_c", F.coalesce("n_c", F.lit(0)))
    n_total = F.sum("n_c").over(Window.partitionBy())
    priors = class_rows.select("label", (F.log(F.col("n_c") + smoothing)
                                         - F.log(n_total + smoothing * k)).alias("log_prior"))
    w_c = cells.groupBy("label").agg(F.sum("w").alias("w_c"))
    return (cells.join(F.broadcast(priors), "label").join(F.broadcast(w_c), "label")
            .select("label", "bucket", "log_prior",
                    (F.log(F.col("w") + smoothing) - F.log(F.col("w_c") + smoothing * num_features))
                    .alias("log_likelihood")))


def _bucket_table(df: DataFrame, num_features: int) -> DataFrame:
    """A per-bucket table (one row per bucket) as the small side of a join."""
    return F.broadcast(df) if num_features <= MAX_BROADCAST_BUCKETS else df


def score(rows: DataFrame, idf: DataFrame, params: DataFrame, key: str = "review_id", label: str = "label",
          terms: str = "terms", num_features: int = NUM_FEATURES) -> DataFrame:
    """Raw class scores: log_prior_c + sum_j x_j * log_likelihood_cj, with x the TF-IDF weight.

    Rows without any term score their log priors. Prediction is 1.0 when the
    positive score is larger, so ties go to class 0.
    """
    tf = term_frequencies(rows, key=key, terms=terms, num_features=num_features)
    lik = params.groupBy("bucket").agg(
        F.max(F.when(F.col("label") == 0, F.col("log_likelihood"))).alias("ll0"),
        F.max(F.when(F.col("label") == 1, F.col("log_likelihood"))).alias("ll1"))
    weighted = tf.join(_bucket_table(idf.select("bucket", "idf"), num_features), "bucket") \
                 .join(_bucket_table(lik, num_features), "bucket")
    x = F.col("tf") * F.col("idf")
    sums = weighted.groupBy(key).agg(F.sum(x * F.col("ll0")).alias("s0"), F.sum(x * F.col("ll1")).alias("s1"))
    priors = params.where(F.col("bucket") == 0).groupBy().agg(
        F.max(F.when(F.col("label") == 0, F.col("log_prior"))).alias("p0"),
        F.max(F.when(F.col("label") == 1, F.col("log_prior"))).alias("p1"))
    out = (rows.select(key, F.col(label).cast("double").alias("label"))
               .join(sums, key, "left")
               .withColumn("_one", F.lit(1)).join(F.broadcast(priors.withColumn("_one", F.lit(1))), "_one"))
    neg = F.col("p0") + F.coalesce("s0", F.lit(0.0))
    pos = F.col("p1") + F.coalesce("s1", F.lit(0.0))
    return out.select(key, "label", neg.alias("raw_negative"), pos.alias("raw_positive"),
                      F.when(pos > neg, 1.0).otherwise(0.0).alias("prediction"))
