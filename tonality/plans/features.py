"""Split and feature jobs: split assignment, terms, hashed TF, IDF, TF-IDF and naive Bayes.

Model rows are the model table (one row per complete review, copies kept)
with the hash split of their review_id. Fitting always uses training rows
only; validation and test rows are only transformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions.text import ml_terms
from tonality.operators import features as FE
from tonality.operators import naive_bayes as NB
from tonality.operators.groups import linked_groups
from tonality.operators.lineage import freeze, spread
from tonality.operators.split import count_per_split, hash_bucket, hash_split, random_split
from tonality.operators.stemming import with_stems
from tonality.plans.preprocess import build_model_table, model_text
from tonality.sources import tables


def model_rows(spark: SparkSession, root: str, frozen: bool = False) -> DataFrame:
    """Model table rows with split, double label and terms.

    ``frozen`` checkpoints the rows, for jobs that read them several times;
    stemming then runs once.
    """
    rows = (build_model_table(spark, root)
            .withColumn("split", hash_split("review_id"))
            .withColumn("label", F.col("label").cast("double"))
            .withColumn("terms", ml_terms("text")))
    return freeze(rows) if frozen else rows


def hash_split_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Split of every distinct complete review, from a seeded md5 bucket of its review_id."""
    ids = tables.complete_reviews(spark, root).select("review_id").distinct()
    return ids.select("review_id", hash_bucket("review_id").alias("bucket"), hash_split("review_id").alias("split"))


def leak_free_split_reviews(spark: SparkSession, root: str) -> DataFrame:
    """A split in which no text is in two parts: review_id, group_id (the smallest review_id of its group) and split.

    Reviews are in one group if their model texts are equal, or the stems of
    their bodies are, directly or through others. The group's id sets its split.
    Texts are compared by SHA-256.
    """
    reviews = spread(tables.complete_reviews(spark, root).select("review_id", "title", "body").dropDuplicates(["review_id"]))
    stems = with_stems(reviews, tables.stop_words(spark, root))
    body = F.array_join("body_stems", " ")
    keyed = stems.select("review_id", F.sha2(model_text(), 256).alias("text"), F.when(body != "", F.sha2(body, 256)).alias("body"))
    return linked_groups(keyed, "review_id", ["text", "body"]).withColumn("split", hash_split("group_id"))


def random_split_reviews(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Seeded random 60/20/20 split of complete reviews, one draw per row."""
    return tables.complete_reviews(spark, root).select("review_id", random_split(seed).alias("split"))


def split_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the model table per split and in total."""
    rows = tables.complete_reviews(spark, root).select(hash_split("review_id").alias("split"))
    return count_per_split(rows)


def split_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Model-table rows per split and class name."""
    from tonality.functions.columns import class_name
    rows = tables.complete_reviews(spark, root)
    return (rows.groupBy(hash_split("review_id").alias("split"), class_name("sentiment").alias("class_name"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def distinct_label_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct binary labels per split: the axes of each split's confusion matrix."""
    from tonality.functions.columns import binary_label
    rows = tables.complete_reviews(spark, root)
    return rows.select(hash_split("review_id").alias("split"), binary_label("sentiment").alias("label")).distinct()


def split_model_text_terms(spark: SparkSession, root: str) -> DataFrame:
    """Each model text cut into the terms that feature hashing consumes."""
    return build_model_table(spark, root).select("review_id", ml_terms("text").alias("terms"))


def hashed_term_frequencies(spark: SparkSession, root: str, num_features: int = FE.NUM_FEATURES) -> DataFrame:
    """Long-form term counts per distinct review and hash bucket."""
    rows = FE.distinct_rows(model_rows(spark, root))
    return FE.term_frequencies(rows, num_features=num_features).select("review_id", "bucket", "tf")


def fit_idf_weights(spark: SparkSession, root: str, num_features: int = FE.NUM_FEATURES) -> DataFrame:
    """IDF of every bucket from the training rows only (copies count)."""
    train = model_rows(spark, root).where(F.col("split") == "train")
    return FE.fit_idf(train, num_features=num_features)


def term_document_frequency(spark: SparkSession, root: str, num_features: int = FE.NUM_FEATURES) -> DataFrame:
    """Document and occurrence counts and the bucket of every training term."""
    train = model_rows(spark, root).where(F.col("split") == "train")
    return FE.with_bucket(FE.term_statistics(train), num_features=num_features).select(
        "term", "bucket", "n_docs", "n_occurrences")


def hash_bucket_collisions(spark: SparkSession, root: str, num_features: int = FE.NUM_FEATURES) -> DataFrame:
    """Buckets that two or more distinct training terms share."""
    train = model_rows(spark, root).where(F.col("split") == "train")
    return FE.bucket_collisions(FE.vocabulary(train), num_features).select("bucket", "n_terms", "terms")


def _tfidf_long(rows: DataFrame, num_features: int) -> DataFrame:
    idf = FE.fit_idf(rows.where(F.col("split") == "train"), num_features=num_features)
    tf = FE.term_frequencies(FE.distinct_rows(rows), keep=("split", "label"), num_features=num_features)
    return FE.tfidf(tf, idf, num_features)


def tfidf_feature_vectors(spark: SparkSession, root: str, num_features: int = FE.NUM_FEATURES) -> DataFrame:
    """Long-form TF-IDF of every distinct model row, weights fitted on training rows."""
    rows = model_rows(spark, root, frozen=True)
    return _tfidf_long(rows, num_features).select("review_id", "split", "label", "bucket", "tf", "weight")


def train_naive_bayes(spark: SparkSession, root: str, num_features: int = FE.NUM_FEATURES) -> DataFrame:
    """Multinomial naive Bayes parameters (smoothing 1) in closed form, per class and bucket."""
    rows = model_rows(spark, root, frozen=True)
    train = rows.where(F.col("split") == "train")
    idf = FE.fit_idf(train, num_features=num_features)
    return NB.fit(train, idf, num_features=num_features)


def naive_bayes_validation_scores(spark: SparkSession, root: str, num_features: int = FE.NUM_FEATURES) -> DataFrame:
    """Raw class scores and prediction of every distinct validation review."""
    rows = model_rows(spark, root, frozen=True)
    train = rows.where(F.col("split") == "train")
    idf = FE.fit_idf(train, num_features=num_features)
    params = NB.fit(train, idf, num_features=num_features)
    valid = FE.distinct_rows(rows.where(F.col("split") == "validation"))
    return NB.score(valid, idf, params, num_features=num_features)


def copied_review_texts(spark: SparkSession, root: str) -> DataFrame:
    """Complete review texts (title and body) that appear under more than one review_id.

    With the hash split keyed on review_id, such copies can land in
    different splits and leak training text into validation or test; the
    ``crosses_splits`` flag shows where that happens. Texts are keyed by a
    SHA-256 of title and body, and both counts are plain aggregates, so a
    text copied very many times is combined inside each task.
    """
    rows = tables.complete_reviews(spark, root)
    key = F.sha2(F.concat_ws("\u001f", "title", "body"), 256)
    agg = (rows.select(key.alias("text_key"), "review_id", hash_split("review_id").alias("split"))
               .groupBy("text_key")
               .agg(F.countDistinct("review_id").alias("n_review_ids"), F.count(F.lit(1)).alias("n_rows"),
                    F.array_sort(F.collect_set("split")).alias("splits")))
    return (agg.where(F.col("n_review_ids") >= 2)
               .withColumn("crosses_splits", F.size("splits") > 1))
