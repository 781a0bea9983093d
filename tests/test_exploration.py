import pytest
from tonality.plans import exploration as X

SQL_CHECKED = [
    "drop_incomplete_reviews",
    "name_sentiment_classes",
    "binary_sentiment_labels",
    "reviews_of_class",
    "sentiment_distribution",
    "sentiment_counts_by_month",
    "product_sentiment_summary",
    "strip_special_characters",
    "tokenize_review_text",
    "remove_stop_words",
    "combine_title_body_tokens",
    "explode_review_words",
    "word_counts_by_sentiment",
    "word_counts_by_product_and_sentiment",
    "word_sentiment_log_odds",
    "top_words_by_sentiment",
    "top_title_words_by_sentiment",
    "ranked_vocabulary_by_sentiment",
    "top_words_per_product",
    "empty_token_reviews",
]


def test_balanced_sample_sizes(spark, medium):
    import math
    from pyspark.sql import functions as F
    r = X._complete(spark, medium)
    m = r.where(F.col("sentiment").isin(1, 2)).count()
    t = math.floor(0.05 * m)
    s = X.balanced_review_sample(spark, medium)
    assert s.columns == r.columns
    per = {row[0]: row[1] for row in s.groupBy("sentiment").count().collect()}
    assert set(per) == {1, 2}
    for code, n in per.items():
        have = r.where(F.col("sentiment") == code).count()
        assert (n == have) if have < t else (0.95 * t <= n <= 1.05 * t)
    # Every sampled row is an input row, repeated rows at most as often as they occur.
    import collections
    src = collections.Counter(tuple(x) for x in r.collect())
    got = collections.Counter(tuple(x) for x in s.collect())
    assert all(src[k] >= v for k, v in got.items())


def test_approximate_words_within_bounds(spark, medium):
    exact = {(r.class_name, r.word): r.n for r in X.word_counts_by_sentiment(spark, medium).collect()}
    for c in ("Positive", "Negative"):
        counts = sorted((n for (cl, _), n in exact.items() if cl == c), reverse=True)
        total, c10 = sum(counts), counts[9]
        approx = X.approx_top_words_by_sentiment(spark, medium).where(f"class_name = '{c}'").collect()
        assert len(approx) == 10
        for row in approx:
            assert exact[(c, row.word)] >= c10 - 0.001 * total
            assert abs(row.n_approx - exact[(c, row.word)]) <= 0.001 * total
        returned = {row.word for row in approx}
        for (cl, w), n in exact.items():
            if cl == c and n > c10 + 0.001 * total:
                assert w in returned
        size = X.approx_vocabulary_size_by_sentiment(spark, medium).where(f"class_name = '{c}'").collect()[0]
        n_words = sum(1 for (cl, _) in exact if cl == c)
        assert abs(size.n_words_approx - n_words) <= 0.05 * n_words


def test_rank_all_over_many_ranges(spark, medium):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from tonality.operators import words as W
    counts = X.word_counts_by_sentiment(spark, medium)
    ranked = W.rank_all(counts, by=["class_name"], rows_per_range=37)
    got = {(r.class_name, r.word): r.rank for r in ranked.collect()}
    w = Window.partitionBy("class_name").orderBy(F.col("n").desc(), F.col("word"))
    expected = {(r.class_name, r.word): r.rk for r in counts.withColumn("rk", F.row_number().over(w)).collect()}
    assert got == expected
