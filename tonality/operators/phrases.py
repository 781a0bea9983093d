"""Phrases and near spellings in a corpus's vocabulary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collocations(texts: DataFrame, words: str = "words", longest: int = 5, least: int = 5, share: float = 1 / 20_000) -> DataFrame:
    """phrase, n_words, n, association: adjacent words that stand together more often than by chance.

    ``words`` is an array. A phrase has 2 to ``longest`` words and occurs
    ``least`` times and in ``share`` of all places at least. ``association`` is
    the logarithm of how much more often it occurs than its words alone would
    have it; only phrases above 0 are returned.

    A phrase can't be more frequent than its parts. So longer ones are only
    counted where both their parts, less the last and the first word, are
    frequent. There are 1 / ``share`` frequent phrases of each length at most,
    which is what gets broadcast.
    """
    total = texts.agg(F.sum(F.size(words))).first()[0] or 0
    enough = max(least, total * share)

    def frequent(phrases: DataFrame) -> DataFrame:
        return F.broadcast(phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= enough).persist())

    single = frequent(texts.select(F.explode(words).alias("phrase")))
    known, found = single, []
    for k in range(2, longest + 1):
        part = lambda first, n: F.array_join(F.slice(words, first, n), " ")
        places = F.when(F.size(words) >= k, F.sequence(F.lit(1), F.size(words) - (k - 1)))
        runs = F.transform(places, lambda i: F.struct(part(i, k).alias("phrase"), part(i, k - 1).alias("head"), part(i + 1, k - 1).alias("tail")))
        both = texts.select(F.inline(runs)).join(known.select(F.col("phrase").alias("head")), "head", "left_semi").join(known.select(F.col("phrase").alias("tail")), "tail", "left_semi")
        known = frequent(both)
        found.append(known.withColumn("n_words", F.lit(k)))
    phrases = reduce(DataFrame.unionByName, found)
    chance = F.sum(F.log(F.col("c") / F.lit(float(total or 1))))
    parts = phrases.select("phrase", "n_words", "n", F.explode(F.split("phrase", " ")).alias("word")).join(single.select(F.col("phrase").alias("word"), F.col("n").alias("c")), "word")
    scored = parts.groupBy("phrase", "n_words", "n").agg(chance.alias("chance"))
    return scored.withColumn("association", F.log(F.col("n") / F.lit(float(total or 1))) - F.col("chance")).drop("chance").where("association > 0")


def spelling_variants(counts: DataFrame, word: str = "word", n: str = "n") -> DataFrame:
    """word, variant, n_word, n_variant: pairs of words one slip apart, the more frequent first.

    A slip is a letter inserted, deleted or replaced, or two neighbours swapped.
    Every word is filed under itself and under what is left without each of its
    letters. Words a slip apart meet in one of these files, and a file holds few:
    one letter more than its name is all that its words can have.
    """
    counts, w = counts.select(F.col(word).alias("word"), F.col(n).alias("n")), F.col("word")
    without = F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.struct(
        F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))).alias("file"), i.alias("at"), F.substring(w, i, F.lit(1)).alias("letter")))
    whole = F.array(F.struct(w.alias("file"), F.lit(0).alias("at"), F.lit("").alias("letter")))
    files = counts.select("word", "n", F.inline(F.concat(whole, without)))
    a, b = files.alias("a"), files.alias("b")
    one_slip = F.expr("a.at = 0 or b.at = 0 or a.at = b.at or (abs(a.at - b.at) = 1 and a.letter = b.letter)")
    first = F.expr("a.n > b.n or (a.n = b.n and a.word < b.word)")
    pairs = a.join(b, F.expr("a.file = b.file and a.word != b.word") & one_slip & first)
    return pairs.select(F.col("a.word").alias("word"), F.col("b.word").alias("variant"), F.col("a.n").alias("n_word"), F.col("b.n").alias("n_variant")).distinct()
