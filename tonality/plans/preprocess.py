"""Preprocessing jobs: stems, the model table and vocabulary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions.columns import POSITIVE_CODE, class_name
from tonality.operators import stemming as S
from tonality.operators.lineage import spread
from tonality.operators import words as W
from tonality.sources import tables


def stem_review_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every review's kept title and body tokens replaced by their Porter stems."""
    stops = tables.stop_words(spark, root)
    r = spread(tables.reviews(spark, root).select("review_id", "title", "body"))
    return S.with_stems(r, stops).select("review_id", "title_stems", "body_stems")


def model_text():
    """Title stems joined by spaces, one space, then the body stems joined likewise."""
    return F.concat_ws(" ", F.array_join("title_stems", " "), F.array_join("body_stems", " "))


def model_table(reviews: DataFrame, stop_words, carry: tuple[str, ...] = ()) -> DataFrame:
    """Complete reviews as model rows: review_id, text, label, sentiment, class_name.

    text is the title stems joined by spaces, one space, then the body stems
    joined likewise. label is 1 for the positive code and 0 otherwise.
    ``carry`` columns are passed through unchanged.
    """
    r = spread(tables.drop_incomplete(reviews).select("review_id", "sentiment", "title", "body", *carry))
    stemmed = S.with_stems(r, stop_words)
    return stemmed.select(
        "review_id",
        model_text().alias("text"),
        F.when(F.col("sentiment") == POSITIVE_CODE, 1).otherwise(0).alias("label"),
        "sentiment",
        class_name("sentiment").alias("class_name"),
        *carry)


def build_model_table(spark: SparkSession, root: str) -> DataFrame:
    """The model table of the complete reviews."""
    return model_table(tables.reviews(spark, root), tables.stop_words(spark, root))


def vocabulary_stem_map(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct kept token of the complete reviews with its stem and occurrences."""
    stops = tables.stop_words(spark, root)
    counts = S.kept_token_counts(tables.complete_reviews(spark, root), stops)
    return S.vocabulary_stems(counts).select("token", "stem", "n")


def top_stems_by_sentiment(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most frequent stems per class, title and body together."""
    stops = tables.stop_words(spark, root)
    r = W.labelled(tables.complete_reviews(spark, root))
    counts = S.stem_counts(S.kept_token_counts(r, stops, by=["class_name"]), by=["class_name"])
    return W.top_k(counts, by=["class_name"], k=k, item="stem").select("class_name", "rank", "stem", "n")
