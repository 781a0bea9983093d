"""Word statistics per sentiment class (or any grouping key).

Words come from the kept (cleaned, stop-filtered) title and body tokens,
split further at whitespace runs. Counting is one hash aggregate with a
map-side partial step, so a hot word or a hot product is combined before the
shuffle. Top-k uses a rank filter, which Spark turns into a per-partition
group limit on both sides of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonality.functions import text as T
from tonality.functions.columns import NEGATIVE, NEGATIVE_CODE, POSITIVE, POSITIVE_CODE, as_col, class_name
from tonality.operators.lineage import spread
from tonality.operators.ordered import ROWS_PER_RANGE, rank_within

CLASSES = (POSITIVE, NEGATIVE)


def with_class(df: DataFrame, sentiment="sentiment", out="class_name") -> DataFrame:
    return df.withColumn(out, class_name(sentiment))


def review_words(df: DataFrame, stop_words: Sequence[str], keep: Sequence[str] = ("class_name",),
                 title="title", body="body", fields: Sequence[str] = ("title", "body"),
                 position: str | None = None) -> DataFrame:
    """One row per word occurrence with the ``keep`` columns.

    ``fields`` picks the text columns whose words are used (title, body or both).
    With ``position`` the 0-based place of the word in the review's word list is kept.
    """
    cols = {"title": title, "body": body}
    df = spread(df.select(*[as_col(k) for k in keep], *[as_col(cols[f]).alias(cols[f]) for f in fields]))
    arrays = [T.split_words(T.kept_tokens(cols[f], stop_words)) for f in fields]
    words = F.concat(*arrays) if len(arrays) > 1 else arrays[0]
    sel = [F.col(k) if isinstance(k, str) else k for k in keep]
    if position:
        return df.select(*sel, F.posexplode(words).alias(position, "word"))
    return df.select(*sel, F.explode(words).alias("word"))


def count_words(words: DataFrame, by: Sequence[str] = ("class_name",), word: str = "word",
                out: str = "n") -> DataFrame:
    """Occurrences (not reviews) of every word per group."""
    return words.groupBy(*by, word).agg(F.count(F.lit(1)).alias(out))


def top_k(counts: DataFrame, by: Sequence[str], k: int = 10, n: str = "n", item: str = "word",
          rank: str = "rank") -> DataFrame:
    """The ``k`` items with the highest count per group; ties go to the smaller item.

    ``row_number() <= k`` over a window lets Spark keep only k rows per group
    in every partition before and after the shuffle, so no task sees a
    group's whole vocabulary.
    """
    w = Window.partitionBy(*by).orderBy(F.col(n).desc(), F.col(item).asc())
    return (counts.withColumn(rank, F.row_number().over(w))
                  .where(F.col(rank) <= k)
                  .withColumn(rank, F.col(rank).cast("int")))


def rank_all(counts: DataFrame, by: Sequence[str], n: str = "n", item: str = "word",
             rank: str = "rank",
             rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Rank a whole vocabulary per group by count descending then item ascending.

    Uses range partitioning and per-range offsets, so a class's vocabulary is
    ranked by many tasks instead of one.
    """
    return rank_within(counts, groups=list(by), order=[F.col(n).desc(), F.col(item).asc()], name=rank, rows_per_range=rows_per_range)


def labelled(df: DataFrame, sentiment: str = "sentiment") -> DataFrame:
    """Rows of the two named classes, with their class name.

    The filter is on the code itself, so it reaches the Parquet scan.
    """
    return with_class(df.where(F.col(sentiment).isin(POSITIVE_CODE, NEGATIVE_CODE)), sentiment)


def approx_top_words(words: DataFrame, by: Sequence[str] = ("class_name",), k: int = 10,
                     max_items: int = 10_000) -> DataFrame:
    """Top ``k`` words per group from a frequent-items sketch of bounded size.

    Each task keeps a sketch of at most ``max_items`` counters, merged across
    tasks; estimated counts are off by at most about ``3.5 / max_items`` of the
    group's word total.
    """
    agg = words.groupBy(*by).agg(F.expr(f"approx_top_k(word, {k}, {max_items})").alias("top"))
    return (agg.select(*by, F.posexplode("top").alias("pos", "item"))
               .select(*by, (F.col("pos") + 1).cast("int").alias("rank"),
                       F.col("item.item").alias("word"), F.col("item.count").cast("bigint").alias("n_approx")))


def approx_vocabulary_size(words: DataFrame, by: Sequence[str] = ("class_name",), rsd: float = 0.01,
                           out: str = "n_words_approx") -> DataFrame:
    """Approximate distinct words per group with a HyperLogLog++ sketch (relative error ``rsd``)."""
    return words.groupBy(*by).agg(F.approx_count_distinct("word", rsd).cast("bigint").alias(out))
