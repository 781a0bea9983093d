"""Exploration jobs over the review store: classes, words, products and months.

Every job takes the session and the folder holding the tables and returns a
DataFrame; nothing is collected except the bounded stop-word list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions import text as T
from tonality.functions.columns import NEGATIVE_CODE, POSITIVE_CODE, binary_label, class_name, month_start_utc
from tonality.operators import phrases as P
from tonality.operators import words as W
from tonality.operators.lineage import freeze, spread
from tonality.sources import tables


def _complete(spark, root) -> DataFrame:
    return tables.complete_reviews(spark, root)


def drop_incomplete_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose sentiment, title and body are all present, all columns unchanged."""
    return _complete(spark, root)


def name_sentiment_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every review with its class name: Positive (2), Negative (1) or null."""
    r = tables.reviews(spark, root)
    return r.select("review_id", "sentiment", class_name("sentiment").alias("class_name"))


def binary_sentiment_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every review with its training label: 1.0 for code 2, 0.0 for anything else."""
    r = tables.reviews(spark, root)
    return r.select("review_id", "sentiment", binary_label("sentiment").alias("label"))


def reviews_of_class(spark: SparkSession, root: str, code: int = NEGATIVE_CODE) -> DataFrame:
    """Complete reviews of one class (Negative by default)."""
    return _complete(spark, root).where(F.col("sentiment") == code).select("review_id", "title", "body")


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Complete reviews per class name; other codes form the null group."""
    return (_complete(spark, root).groupBy(class_name("sentiment").alias("class_name"))
            .agg(F.count(F.lit(1)).alias("n_reviews")))


def sentiment_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Complete reviews per posting month (UTC) and class name."""
    r = _complete(spark, root)
    return (r.groupBy(month_start_utc(F.col("posted_at")).alias("month"),
                      class_name("sentiment").alias("class_name"))
            .agg(F.count(F.lit(1)).alias("n_reviews")))


def product_sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per product: complete reviews, positive, negative and other codes, and the positive share.

    One hash aggregate; the partial step combines a hot product inside every
    task before the shuffle, so its size does not matter.
    """
    r = _complete(spark, root)
    s = F.col("sentiment")
    agg = r.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(s == POSITIVE_CODE, 1)).alias("n_positive"),
        F.count(F.when(s == NEGATIVE_CODE, 1)).alias("n_negative"))
    return (agg.withColumn("n_other", F.col("n_reviews") - F.col("n_positive") - F.col("n_negative"))
               .withColumn("positive_share",
                           F.try_divide(F.col("n_positive").cast("double"),
                                        (F.col("n_positive") + F.col("n_negative")).cast("double"))))


def strip_special_characters(spark: SparkSession, root: str) -> DataFrame:
    """Titles and bodies with every non-ASCII-alphanumeric, non-whitespace character deleted."""
    r = tables.reviews(spark, root)
    return r.select("review_id", T.strip_special("title").alias("title_clean"),
                    T.strip_special("body").alias("body_clean"))


def tokenize_review_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, lowercased titles and bodies split at single spaces, empties dropped."""
    r = tables.reviews(spark, root)
    return r.select("review_id", T.clean_tokens("title").alias("title_tokens"),
                    T.clean_tokens("body").alias("body_tokens"))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Title and body tokens without stop words, order and repeats kept."""
    stops = tables.stop_words(spark, root)
    r = tables.reviews(spark, root)
    return r.select("review_id", T.kept_tokens("title", stops).alias("title_kept"),
                    T.kept_tokens("body", stops).alias("body_kept"))


def combine_title_body_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Kept title then body tokens of each complete review as one space-separated string."""
    stops = tables.stop_words(spark, root)
    r = _complete(spark, root)
    return r.select("review_id", class_name("sentiment").alias("class_name"),
                    T.join_tokens(T.kept_tokens("title", stops), T.kept_tokens("body", stops)).alias("combined"))


def _class_words(spark, root, fields=("title", "body"), position=None) -> DataFrame:
    stops = tables.stop_words(spark, root)
    r = W.labelled(_complete(spark, root))
    keep = ["review_id", "class_name"] if position else ["class_name"]
    return W.review_words(r, stops, keep=keep, fields=fields, position=position)


def explode_review_words(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence of a Positive or Negative review, with its position."""
    w = _class_words(spark, root, position="pos")
    return w.select("review_id", "class_name", F.col("pos").cast("int"), "word")


def word_counts_by_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word per class, after cleaning and stop-word removal."""
    return W.count_words(_class_words(spark, root))


def word_counts_by_product_and_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word per product and class: product-level sentiment vocabularies."""
    keys = ["product_id", "class_name"]
    rows = W.labelled(_complete(spark, root))
    return W.count_words(W.review_words(rows, tables.stop_words(spark, root), keep=keys), by=keys)


def word_sentiment_log_odds(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each word speaks for Positive (above 0) or Negative (below 0) reviews.

    The difference of the word's log shares in the two classes, with every
    count raised by one, so a word that one class lacks stays finite.
    """
    n = F.sum(F.when(F.col("class_name") == "Positive", F.col("n")).otherwise(0))
    m = F.sum(F.when(F.col("class_name") == "Negative", F.col("n")).otherwise(0))
    words = freeze(word_counts_by_sentiment(spark, root).groupBy("word").agg(n.alias("n_positive"), m.alias("n_negative")))
    size, positive, negative = words.agg(F.count(F.lit(1)), F.sum("n_positive"), F.sum("n_negative")).first()

    def log_share(count: str, total: int | None):
        return F.log((F.col(count) + 1.0) / float((total or 0) + size or 1))

    return words.withColumn("log_odds", log_share("n_positive", positive) - log_share("n_negative", negative))


def top_words_by_sentiment(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most frequent words of Positive and of Negative reviews, title and body together."""
    return W.top_k(word_counts_by_sentiment(spark, root), by=["class_name"], k=k).select(
        "class_name", "rank", "word", "n")


def top_title_words_by_sentiment(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most frequent title words per class."""
    counts = W.count_words(_class_words(spark, root, fields=("title",)))
    return W.top_k(counts, by=["class_name"], k=k).select("class_name", "rank", "word", "n")


def ranked_vocabulary_by_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Each class's whole vocabulary ranked by count descending, then word."""
    ranked = W.rank_all(word_counts_by_sentiment(spark, root), by=["class_name"])
    return ranked.select("class_name", F.col("rank").cast("bigint"), "word", "n")


def top_words_per_product(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most frequent words of each product's complete reviews, any sentiment code."""
    stops = tables.stop_words(spark, root)
    words = W.review_words(_complete(spark, root), stops, keep=["product_id"])
    counts = W.count_words(words, by=["product_id"])
    return W.top_k(counts, by=["product_id"], k=k).select("product_id", "rank", "word", "n")


def empty_token_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Complete reviews left without any word after cleaning and stop-word removal."""
    stops = tables.stop_words(spark, root)
    r = _complete(spark, root)
    words = T.text_words(T.kept_tokens("title", stops), T.kept_tokens("body", stops))
    return r.where(F.size(words) == 0).select("review_id", "sentiment", "title", "body")


def approx_vocabulary_size_by_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Distinct words per class estimated with a HyperLogLog++ sketch."""
    return W.approx_vocabulary_size(_class_words(spark, root))


def approx_top_words_by_sentiment(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top words per class from a bounded frequent-items sketch."""
    return W.approx_top_words(_class_words(spark, root), k=k)


def balanced_review_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A ten-percent sample of complete reviews, half positive and half negative.

    Each class gives floor(fraction / 2 * M) rows drawn at random without
    replacement, M being the complete reviews of either class.
    """
    from tonality.operators.sampling import balanced_sample
    return balanced_sample(_complete(spark, root), "sentiment", [NEGATIVE_CODE, POSITIVE_CODE], fraction, seed)


def word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of two to five words that stand together more often than by chance; stop words stay."""
    reviews = spread(tables.complete_reviews(spark, root).select("title", "body"))
    words = lambda c: F.array_remove(F.split(F.lower(T.strip_special(c)), r"\s+"), "")
    fields = freeze(reviews.select(F.explode(F.array(words("title"), words("body"))).alias("words")))
    return P.collocations(fields).select("phrase", "n_words", "n", "association")


def vocabulary_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Words of five letters or more that are one typing slip apart, the more frequent one first."""
    counts = word_counts_by_sentiment(spark, root).where(F.col("word").rlike("^[a-z]{5,}$")).groupBy("word").agg(F.sum("n").alias("n"))
    return P.spelling_variants(freeze(counts)).select("word", "variant", "n_word", "n_variant")
