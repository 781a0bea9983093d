import pytest
from pyspark.sql import functions as F

from tonality.functions import text as T

# Made-up review snippets with punctuation, accents, emoji, tabs and line breaks.
CASES = [
    ("Great BOOK!!!", ["great", "book"]),
    ("I don't like it", ["i", "dont", "like", "it"]),
    ("well-made,sturdy", ["wellmadesturdy"]),
    ("café 5/5 ⭐⭐", ["caf", "55"]),
    ("the\tend", ["the\tend"]),
    ("a  b\n\nc", ["a", "b\n\nc"]),
    ("don’t “nice”", ["dont", "nice"]),
    ("!!!", []),
    ("", []),
    (None, None),
]


@pytest.fixture(scope="module")
def tokens(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    return {r.i: r.tok for r in df.select("i", T.clean_tokens("t").alias("tok")).collect()}


def test_clean_tokens(tokens):
    for i, (_, expected) in enumerate(CASES):
        assert tokens[i] == expected, CASES[i]


def test_stop_words_and_words(spark):
    stops = ["the", "i", "it", "don't"]
    df = spark.createDataFrame([("The\tend of it", "I don't know the end")], "title string, body string")
    row = df.select(T.kept_tokens("title", stops).alias("tk"), T.kept_tokens("body", stops).alias("bk"),
                    T.text_words(T.kept_tokens("title", stops), T.kept_tokens("body", stops)).alias("w"),
                    T.join_tokens(T.kept_tokens("title", stops), T.kept_tokens("body", stops)).alias("j")).first()
    # A token holding a tab is not a stop word, but its pieces count as words.
    assert row.tk == ["the\tend", "of"]
    assert row.bk == ["dont", "know", "end"]
    assert row.w == ["the", "end", "of", "dont", "know", "end"]
    assert row.j == "the\tend of dont know end"


def test_null_arrays(spark):
    df = spark.createDataFrame([(None,)], "t string")
    row = df.select(T.kept_tokens("t", ["a"]).alias("k"), T.split_words(T.kept_tokens("t", ["a"])).alias("w"),
                    T.join_tokens(F.lit(None).cast("array<string>")).alias("j")).first()
    assert row.k is None and row.w == [] and row.j == ""
