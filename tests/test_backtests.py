"""Models are judged on years and texts that they never learned from."""

import random

from tonality.plans import backtests as B


def reviews(spark, n=360, flipped=()):
    r = random.Random(9)
    rows = []
    for i in range(n):
        label = i % 2
        words = r.choices(("great", "lovely") if label else ("awful", "broken"), k=3) + r.choices(("box", "lamp", "door", "mat"), k=5)
        rows.append((i, " ".join(words), float(label != (i in flipped)), 2000 + i // 120))
    return rows


SCHEMA = "review_id long, text string, label double, year int"


def test_flipped_labels_are_suspected(spark):
    flipped = {10, 57, 200}
    rows = reviews(spark, flipped=flipped)
    rows += [(1000, rows[4][1], 0.0, 2000), (1001, rows[4][1], 1.0, 2001)]  # one text with both labels
    found = {r["review_id"]: r for r in B.scores_by_others(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == {r[0] for r in rows}
    assert {i for i, r in found.items() if r["prediction"] != r["label"]} == flipped | {1001}
    assert found[4]["score"] == found[1000]["score"] == found[1001]["score"]


def test_years_are_judged_by_earlier_ones(spark):
    rows = [r for r in reviews(spark) if r[3] != 2000 or r[2] == 1.0]  # the first year has one label only
    rows += [(2000 + i, "great box", 1.0, 2005) for i in range(9)]
    found = {r["year"]: r for r in B.backtest_years(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {y: (r["n_train"], r["n_test"]) for y, r in found.items()} == {2001: (60, 120), 2002: (180, 120), 2005: (300, 9)}
    assert all(found[2001][m] is None for m in ("auc_pr", "auc_roc", "weighted_f1", "accuracy"))
    assert found[2002]["auc_roc"] > 0.99 and found[2002]["accuracy"] > 0.95
    assert found[2005]["auc_roc"] is None and found[2005]["accuracy"] == 1.0
    assert B.backtest_years(spark.createDataFrame([], SCHEMA)).count() == 0
