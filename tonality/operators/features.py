"""Hashed TF-IDF features, in long form and as ML vectors.

Long form (one row per review and bucket) is read off the sparse vectors
``HashingTF`` builds, so the tables line up with the vectors Spark ML uses
for model training. Term-level tables (which terms share a bucket) hash each
distinct term the same way. IDF weights are fitted on the training rows only
and applied to every split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


NUM_FEATURES = 50_000
# The per-bucket weight table has one row per bucket; broadcast it below this width.
MAX_BROADCAST_BUCKETS = 5_000_000


def distinct_rows(df: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per key; copies of a review carry identical content.

    A hash aggregate with a partial step, so a large group of copies is
    reduced inside each task before the shuffle.
    """
    return df.dropDuplicates([key])


# The struct form of an ML vector: sparse vectors carry indices and values.
VECTOR_STRUCT = "struct<v: struct<type: tinyint, size: int, indices: array<int>, values: array<double>>>"


def vector_struct(vector: str):
    """An ML vector column in its struct form, as the field ``v``; the change is made inside the JVM."""
    return F.from_json(F.to_json(F.struct(F.col(vector).alias("v"))), VECTOR_STRUCT)


def vector_entries(df: DataFrame, vector: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per stored entry of a sparse ML vector column: ``keep``, ``index``, ``value``.

    The index and value arrays of its struct form are exploded together.
    """
    return (df.select(*keep, vector_struct(vector).alias("_s"))
              .select(*keep, F.explode(F.arrays_zip("_s.v.indices", "_s.v.values")).alias("_e"))
              .select(*keep, F.col("_e.indices").alias("index"), F.col("_e.values").alias("value")))


def term_frequencies(rows: DataFrame, key: str = "review_id", terms: str = "terms",
                     keep: Sequence[str] = (), num_features: int = NUM_FEATURES) -> DataFrame:
    """Long-form hashed term counts: one row per key and bucket with ``tf`` > 0.

    ``HashingTF`` counts each row's terms per bucket (colliding terms add
    up); its sparse vector is exploded row by row, so no shuffle is needed.
    """
    hashed = HashingTF(inputCol=terms, outputCol="_tf_vector", numFeatures=num_features).transform(rows)
    return (vector_entries(hashed, "_tf_vector", [key, *keep])
            .select(key, *keep, F.col("index").alias("bucket"), F.col("value").cast("bigint").alias("tf")))


def document_frequencies(train: DataFrame, terms: str = "terms", num_features: int = NUM_FEATURES,
                         key: str = "review_id") -> DataFrame:
    """Per bucket, the number of training rows holding at least one of its terms."""
    tf = term_frequencies(train, key=key, terms=terms, num_features=num_features)
    return tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_docs"))


def fit_idf(train: DataFrame, terms: str = "terms", num_features: int = NUM_FEATURES) -> DataFrame:
    """``idf = ln((N + 1) / (n_docs + 1))`` for every bucket 0 .. num_features-1."""
    spark = train.sparkSession
    n = train.count()
    df_counts = document_frequencies(train, terms, num_features)
    return (all_buckets(spark, num_features).join(df_counts, "bucket", "left")
            .select("bucket", F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"))
            .withColumn("idf", F.log((F.lit(n) + 1.0) / (F.col("n_docs") + 1.0))))


def weight_table(idf: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """The idf table prepared as the small side of a join (its width is the bucket count)."""
    small = idf.select("bucket", "idf")
    return F.broadcast(small) if num_features <= MAX_BROADCAST_BUCKETS else small


def tfidf(tf: DataFrame, idf: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Long-form TF-IDF: ``weight = tf * idf`` (not normalised)."""
    return tf.join(weight_table(idf, num_features), "bucket").withColumn("weight", F.col("tf") * F.col("idf"))


def feature_pipeline(text: str = "text", num_features: int = NUM_FEATURES) -> Pipeline:
    """Tokenizer, HashingTF and IDF, the vector form of the long-form tables."""
    return Pipeline(stages=[
        Tokenizer(inputCol=text, outputCol="tokens"),
        HashingTF(inputCol="tokens", outputCol="raw_features", numFeatures=num_features),
        IDF(inputCol="raw_features", outputCol="features"),
    ])


def fit_features(train: DataFrame, text: str = "text", num_features: int = NUM_FEATURES) -> PipelineModel:
    """Fit the feature pipeline on the training rows only."""
    return feature_pipeline(text, num_features).fit(train)


def with_bucket(df: DataFrame, term: str = "term", num_features: int = NUM_FEATURES, out: str = "bucket") -> DataFrame:
    """Add the bucket of a term: the one index in ``HashingTF``'s vector of that term alone."""
    hashed = HashingTF(inputCol="_alone", outputCol="_tf_vector", numFeatures=num_features).transform(
        df.withColumn("_alone", F.array(term)))
    return vector_entries(hashed, "_tf_vector", df.columns).withColumnRenamed("index", out).drop("value")


def vocabulary(rows: DataFrame, terms: str = "terms") -> DataFrame:
    return rows.select(F.explode(terms).alias("term")).distinct()


def term_statistics(rows: DataFrame, terms: str = "terms") -> DataFrame:
    """Per distinct term: rows holding it (repeats counted) and total occurrences.

    Every row gives its terms once as occurrences and its distinct terms once
    as documents, so one pass and one aggregate count both.
    """
    def tagged(array, doc: int):
        return F.transform(array, lambda t: F.struct(t.alias("term"), F.lit(doc).alias("doc")))

    both = F.concat(tagged(F.col(terms), 0), tagged(F.array_distinct(terms), 1))
    return (rows.select(F.inline(both)).groupBy("term")
            .agg(F.sum("doc").alias("n_docs"), F.sum(1 - F.col("doc")).alias("n_occurrences")))


def bucket_collisions(vocab: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Buckets shared by two or more distinct terms, with the terms in code-point order."""
    return (with_bucket(vocab, num_features=num_features)
                 .groupBy("bucket").agg(F.count(F.lit(1)).alias("n_terms"),
                                        F.array_sort(F.collect_list("term")).alias("terms"))
                 .where(F.col("n_terms") >= 2))


def all_buckets(spark: SparkSession, num_features: int = NUM_FEATURES) -> DataFrame:
    return spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
