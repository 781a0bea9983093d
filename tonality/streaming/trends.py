"""Word counts that fade: an occurrence counts half after each half-life.

Within a span of arrival times, occurrences are weighted forward from the span's
start, so the weights of rows that have arrived never change and add up like
counts, also before the shuffle. Fading is left to the reader. The state store
holds the spans that can still grow; a word that has gone quiet leaves it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonality.functions import text as T
from tonality.functions.columns import all_present, class_name
from tonality.operators.words import CLASSES

HALF_LIFE_DAYS = 30
SPAN = "30 days"
FORGET_AFTER = "1 day"


def _half_lives(since, until, half_life_days: float) -> Column:
    return (F.unix_micros(until) - F.unix_micros(since)) / (half_life_days * 86_400e6)


def weigh_words(reviews: DataFrame, stop_words: Sequence[str], log: str, checkpoint: str, half_life_days: float = HALF_LIFE_DAYS,
                span: str = SPAN, lateness: str = FORGET_AFTER) -> StreamingQuery:
    """Append the changed weights by span, class and word to ``log``, and stop when all that has landed is weighed.

    Reviews without a class or a word have one row without a word, as their
    arrival, too, tells how late it is. Rows may arrive up to ``lateness`` after later ones.
    """
    named = class_name("sentiment")
    words = F.concat(*(T.split_words(T.kept_tokens(c, stop_words)) for c in ("title", "body")))
    counted = F.when(all_present("sentiment", "title", "body") & named.isin(*CLASSES), words)
    rows = reviews.withWatermark("ingested_at", lateness).select("ingested_at", named.alias("class_name"), F.explode_outer(counted).alias("word"))
    by_span = F.window("ingested_at", span)
    spans = rows.select("ingested_at", "class_name", "word", by_span.alias("span"))
    weight = F.pow(F.lit(2.0), _half_lives(F.col("span.start"), F.col("ingested_at"), half_life_days))
    weights = spans.groupBy("span", "class_name", "word").agg(F.sum(weight).alias("weight"), F.max("ingested_at").alias("latest"))

    def store(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(F.col("span.start").alias("since"), "class_name", "word", "weight", "latest")
        changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log)

    writer = weights.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store)
    return writer.trigger(availableNow=True).start()


def recent_words(spark: SparkSession, log: str, half_life_days: float = HALF_LIFE_DAYS, least: float = 1.0) -> DataFrame:
    """class_name, word and `recent_n`, its faded count at the latest arrival, where that is ``least`` or more."""
    updates = spark.read.parquet(log)
    now = updates.agg(F.max("latest").alias("now"))
    last = updates.where("word is not null").groupBy("since", "class_name", "word").agg(F.max_by("weight", "batch_id").alias("weight"))
    faded = F.col("weight") * F.pow(F.lit(2.0), -_half_lives(F.col("since"), F.col("now"), half_life_days))
    return last.join(F.broadcast(now)).groupBy("class_name", "word").agg(F.sum(faded).alias("recent_n")).where(F.col("recent_n") >= least)
