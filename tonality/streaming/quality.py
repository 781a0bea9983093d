"""Following a deployed classifier as people's labels for its predictions come in later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonality.functions.columns import month_start_utc
from tonality.operators.calibration import finite
from tonality.operators.lineage import path_exists

CHECKED_WITHIN = "4320 hours"


def checked_predictions(predictions: DataFrame, checks: DataFrame, within: str = CHECKED_WITHIN, lateness: str = "1 day") -> DataFrame:
    """Every check of a prediction made ``within`` that time after it: `scored_at` and whether the label is `correct`.

    ``predictions`` (review_id, prediction, scored_at) and ``checks`` (review_id,
    label, checked_at) are streams. A prediction is forgotten once both streams
    have passed the time in which a check could count; the slower one decides, so
    neither has to keep pace. Rows may come up to ``lateness`` after later ones.
    Checks without a label do not count.
    """
    scored = predictions.select(F.col("review_id").alias("scored_id"), "prediction", "scored_at").withWatermark("scored_at", lateness)
    labelled = checks.where(finite("label")).select("review_id", "label", "checked_at").withWatermark("checked_at", lateness)
    in_time = (F.col("checked_at") >= F.col("scored_at")) & (F.col("checked_at") <= F.col("scored_at") + F.expr(f"interval {within}"))
    found = scored.join(labelled, (F.col("scored_id") == F.col("review_id")) & in_time)
    return found.select("scored_at", (F.col("label") == F.col("prediction")).alias("correct"))


def count_by_month(checked: DataFrame, log: str, checkpoint: str) -> StreamingQuery:
    """Append each batch's counts by month of scoring to ``log``, and stop when all that has landed is counted."""

    def store(batch: DataFrame, batch_id: int) -> None:
        month = month_start_utc("scored_at").alias("month")
        counts = batch.groupBy(month).agg(F.count(F.lit(1)).alias("n_checks"), F.count_if("correct").alias("n_correct"))
        counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log)

    writer = checked.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(store)
    return writer.trigger(availableNow=True).start()


def accuracy_by_month(spark: SparkSession, log: str) -> DataFrame:
    """month, n_checks, n_correct and accuracy so far; a batch that was repeated after a failure counts once."""
    if not path_exists(spark, log):
        return spark.createDataFrame([], "month timestamp, n_checks bigint, n_correct bigint, accuracy double")
    counts = spark.read.parquet(log).dropDuplicates(["batch_id", "month"])
    total = counts.groupBy("month").agg(F.sum("n_checks").alias("n_checks"), F.sum("n_correct").alias("n_correct"))
    return total.withColumn("accuracy", F.col("n_correct") / F.col("n_checks"))
