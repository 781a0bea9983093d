"""Readers for the review store tables kept as Parquet in one folder.

A folder holds ``reviews``, ``pending_reviews``, ``review_csv_lines``,
``stop_words`` and ``svm_param_sets``, each as ``<name>.parquet``.
Only the columns a job selects are read: Parquet column pruning and filter
push-down apply to every reader here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tonality.functions.columns import all_present


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def reviews(spark: SparkSession, root: str) -> DataFrame:
    """Labelled reviews: review_id, product_id, user_id, sentiment, title, body, posted_at, ingested_at."""
    return read_table(spark, root, "reviews")


def complete_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose sentiment, title and body are all present (repeated rows stay)."""
    return drop_incomplete(reviews(spark, root))


def drop_incomplete(df: DataFrame, cols=("sentiment", "title", "body")) -> DataFrame:
    """Keep rows with no null in the given columns; empty and blank strings stay."""
    return df.where(all_present(*cols))


def pending_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pending_reviews")


def review_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_csv_lines")


def svm_param_sets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "svm_param_sets")


def stop_word_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")


def stop_word_list(words: DataFrame, column: str = "word") -> list[str]:
    """Collect a stop-word table: a language's function words, a list that does not grow with the reviews."""
    return sorted({r[0] for r in words.select(column).where(words[column].isNotNull()).collect()})


def stop_words(spark: SparkSession, root: str) -> list[str]:
    return stop_word_list(stop_word_table(spark, root))
