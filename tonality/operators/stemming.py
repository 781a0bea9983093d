"""Corpus stemming.

Two shapes of work:

* per review (``with_stems``): every kept token is replaced by its stem in
  place, a map-only step with no shuffle;
* per vocabulary (``stem_counts``): token counts are aggregated first, and
  only the distinct tokens are stemmed, then counts are regrouped by stem.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.functions import text as T
from tonality.functions.stemming import stem_token, stem_tokens


def with_stems(df: DataFrame, stop_words: Sequence[str], title="title", body="body",
               out=("title_stems", "body_stems")) -> DataFrame:
    """Add the stems of the kept title and body tokens; a null field gives []."""
    return (df.withColumn(out[0], stem_tokens(T.kept_tokens(title, stop_words)))
              .withColumn(out[1], stem_tokens(T.kept_tokens(body, stop_words))))


def kept_token_counts(df: DataFrame, stop_words: Sequence[str], by: Sequence[str] = (),
                      title="title", body="body") -> DataFrame:
    """Occurrences of every kept token (space-split, not yet split at other whitespace)."""
    empty = F.array().cast("array<string>")
    toks = F.concat(F.coalesce(T.kept_tokens(title, stop_words), empty),
                    F.coalesce(T.kept_tokens(body, stop_words), empty))
    return (df.select(*by, F.explode(toks).alias("token"))
              .groupBy(*by, "token").agg(F.count(F.lit(1)).alias("n")))


def vocabulary_stems(token_counts: DataFrame) -> DataFrame:
    """Token counts with each distinct token's stem."""
    return token_counts.withColumn("stem", stem_token("token"))


def stem_counts(token_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every stem, stems split at whitespace runs like words."""
    stems = vocabulary_stems(token_counts)
    pieces = stems.select(*by, F.explode(F.array_remove(F.split("stem", T.WS_RUN), "")).alias("stem"), "n")
    return pieces.groupBy(*by, "stem").agg(F.sum("n").alias("n"))
