import collections
import math

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tonality.operators import features as FE
from tonality.plans import features as J

SQL_CHECKED = ["hash_split_reviews", "distinct_label_values", "split_row_counts", "split_class_balance",
               "copied_review_texts"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_split_jobs_match_reference_sql(spark, medium, name):
    assert_matches_sql(getattr(J, name)(spark, medium), medium, name)


def test_random_split_sizes_and_completeness(spark, medium):
    df = J.random_split_reviews(spark, medium)
    n = df.count()
    counts = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    assert sum(counts.values()) == n
    for name, f in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
        assert abs(counts[name] - f * n) <= 4 * math.sqrt(n * f * (1 - f))


def test_ml_terms_like_tokenizer(spark):
    # Cuts at every single whitespace character, keeping inner empty terms.
    rows = [("",), (" ",), (" a b",), ("a b ",), ("a  b",), ("A\tB\nc",), (None,)]
    df = spark.createDataFrame(rows, "text string")
    from tonality.functions.text import ml_terms
    got = [r.t for r in df.select(ml_terms("text").alias("t")).collect()]
    assert got == [[""], [], ["", "a", "b"], ["a", "b"], ["a", "", "b"], ["a", "b", "c"], None]


def test_long_form_matches_spark_ml(spark, small):
    rows = J.model_rows(spark, small, frozen=True)
    train = rows.where(F.col("split") == "train")
    model = FE.fit_features(train)
    # IDF per bucket equals the fitted IDFModel.
    idf = {r.bucket: (r.n_docs, r.idf) for r in FE.fit_idf(train).collect()}
    ml_idf = model.stages[-1].idf.toArray()
    assert len(idf) == FE.NUM_FEATURES
    assert all(abs(idf[b][1] - ml_idf[b]) < 1e-9 for b in range(FE.NUM_FEATURES))
    # Term counts per review equal HashingTF's sparse vectors.
    tf = collections.defaultdict(dict)
    for r in FE.term_frequencies(FE.distinct_rows(rows)).collect():
        tf[r.review_id][r.bucket] = r.tf
    vecs = model.transform(FE.distinct_rows(rows)).select("review_id", "raw_features").collect()
    for r in vecs:
        v = r.raw_features
        assert {int(i): int(x) for i, x in zip(v.indices, v.values)} == tf.get(r.review_id, {})


def test_naive_bayes_matches_spark_ml(spark, small):
    rows = J.model_rows(spark, small, frozen=True)
    train = rows.where(F.col("split") == "train")
    feats = FE.fit_features(train)
    nb = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(feats.transform(train))
    params = {(r.label, r.bucket): (r.log_prior, r.log_likelihood)
              for r in J.train_naive_bayes(spark, small).collect()}
    theta = nb.theta.toArray()
    pi = nb.pi.toArray()
    for c in (0, 1):
        assert params[(c, 0)][0] == pytest.approx(pi[c], abs=1e-9)
        for b in (0, 10393, 36168, 49999):
            assert params[(c, b)][1] == pytest.approx(theta[c][b], abs=1e-9)
    scores = {r.review_id: r for r in J.naive_bayes_validation_scores(spark, small).collect()}
    valid = FE.distinct_rows(rows.where(F.col("split") == "validation"))
    for r in nb.transform(feats.transform(valid)).select("review_id", "rawPrediction", "prediction").collect():
        s = scores[r.review_id]
        assert s.raw_negative == pytest.approx(r.rawPrediction[0], rel=1e-9, abs=1e-6)
        assert s.raw_positive == pytest.approx(r.rawPrediction[1], rel=1e-9, abs=1e-6)
        assert s.prediction == r.prediction


def test_term_statistics_and_collisions(spark, small):
    rows = J.model_rows(spark, small).where(F.col("split") == "train")
    terms = [r.terms for r in rows.select("terms").collect()]
    docs, occ = collections.Counter(), collections.Counter()
    for t in terms:
        occ.update(t)
        docs.update(set(t))
    got = {r.term: (r.n_docs, r.n_occurrences) for r in J.term_document_frequency(spark, small).collect()}
    assert got == {t: (docs[t], occ[t]) for t in occ}
    from pyspark.ml.feature import HashingTF
    htf = HashingTF(numFeatures=FE.NUM_FEATURES)
    by_bucket = collections.defaultdict(set)
    for t in occ:
        by_bucket[htf.indexOf(t)].add(t)
    expected = {b: sorted(ts) for b, ts in by_bucket.items() if len(ts) >= 2}
    got_c = {r.bucket: list(r.terms) for r in J.hash_bucket_collisions(spark, small).collect()}
    assert got_c == expected
