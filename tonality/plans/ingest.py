"""Ingest jobs for CSV review exports landed in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.operators.lineage import run_folder
from tonality.sources import csv_reviews as C
from tonality.sources import stages
from tonality.sources.stored import write_table

STAGE = "reviews-ingested"


def parse_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every export file, typed, with bad or missing fields as null."""
    return C.read_review_csv(spark, folder)


def ingest_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Read the exports, drop records missing a field, store the typed review table.

    Returns the stored table. Each run stores into a new folder, which replaces
    that of earlier runs for ``ingested_reviews``.
    """
    def build() -> str:
        target = out or run_folder(spark, "reviews-ingested")
        write_table(C.complete_records(C.read_review_csv(spark, folder)), target)
        return target

    return spark.read.parquet(stages.renew(spark, STAGE, folder, build))


def ingested_reviews(spark: SparkSession, folder: str) -> DataFrame | None:
    """The review table that was last ingested from a folder of exports, or None."""
    runs = stages.finished_runs(spark, STAGE, folder)
    newest = runs.orderBy(F.col("finished_at").desc()).first() if runs is not None else None
    return spark.read.parquet(newest["folder"]) if newest else None


def export_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: lines, records, complete records and dropped records."""
    recs = C.read_review_csv(spark, folder, with_file=True)
    per_file = recs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("sentiment").isNotNull() & F.col("title").isNotNull() & F.col("text").isNotNull(),
                       1)).alias("n_complete"))
    lines = C.line_counts(spark, folder)
    return (lines.join(per_file, "file_name", "left")
            .select("file_name", "n_lines",
                    F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                    F.coalesce("n_complete", F.lit(0)).cast("bigint").alias("n_complete"))
            .withColumn("n_dropped", F.col("n_records") - F.col("n_complete")))
