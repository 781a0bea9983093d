"""Exact token counts for every context limit, from one histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.batches import steps, task
from tonality.llm.tokens import WordTokenizer
from tonality.operators.ordered import running_totals


def length_histogram(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """n_tokens, n_docs: how many texts have each encoded length; null and empty texts have length 0.

    `definition` is the content of a tokenizer's JSON file.
    """

    @task
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        for batch in steps(batches):
            n_tokens, n_docs = np.unique(tokenizer.encode(batch.column("text").to_pylist())[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(n_tokens), pa.array(n_docs, pa.int64())], names=["n_tokens", "n_docs"])

    rows = docs.select(F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return rows.mapInArrow(count, "n_tokens long, n_docs long").groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Adds `docs_from` and `tokens_from`: documents of this length or more, and their tokens."""
    tokens = histogram.withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    summed = running_totals(tokens, order=[F.col("n_tokens").desc()], sums=["n_docs", "tokens"])
    return summed.select("n_tokens", "n_docs", F.col("cum_n_docs").alias("docs_from"), F.col("cum_tokens").alias("tokens_from"))


def at_every_length(sums: DataFrame) -> DataFrame:
    """For each length as a context limit: the tokens left when longer documents are cut, and the share of documents that fit.

    The smallest limit whose `share_fitting` reaches q is the q-quantile of the lengths.
    """
    whole = sums.agg(F.max("docs_from").alias("docs"), F.max("tokens_from").alias("tokens")).first()
    docs, tokens = whole["docs"] or 0, whole["tokens"] or 0
    longer = F.col("docs_from") - F.col("n_docs")
    within = F.lit(tokens) - F.col("tokens_from") + F.col("n_tokens") * F.col("docs_from")
    return sums.select("*", F.lit(tokens).cast("long").alias("total_tokens"), within.alias("tokens_within"), (1 - longer / F.lit(docs)).alias("share_fitting"))


def tokens_within(sums: DataFrame, limit: int) -> int:
    """The tokens left when every document is cut at any `limit`: shorter ones count in full, others as the limit."""
    whole, longer = (F.max("tokens_from"), F.struct(F.max(F.when(F.col("n_tokens") >= limit, F.col("docs_from"))).alias("docs"), F.max(F.when(F.col("n_tokens") >= limit, F.col("tokens_from"))).alias("tokens")))
    r = sums.agg(whole.alias("tokens"), longer.alias("longer")).first()
    return (r["tokens"] or 0) - (r["longer"]["tokens"] or 0) + limit * (r["longer"]["docs"] or 0)
