"""From raw documents to token ids: filters, near-duplicates, benchmark passages, then the encoding.

`STAGES` lists the steps in order. Each takes (spark, docs, folder of tables)
and returns a DataFrame; `run` stores every result before the next step reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.batches import sized
from tonality.llm.decontaminate import find_benchmark_passages, is_contaminated
from tonality.llm.near_duplicates import near_duplicates
from tonality.llm.perplexity import judge_perplexity
from tonality.llm.pieces import encode_pieces
from tonality.llm.repetition import judge_repetition
from tonality.operators.lineage import run_folder
from tonality.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` less the rows whose doc_id is in `rejected`; rows without one stay."""
    return docs.join(sized(rejected.select("doc_id").where("doc_id is not null").distinct()), "doc_id", "left_anti").select(docs.columns)


def drop_unlike_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that a model of the documents labelled as good finds improbable for their language."""
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1")
    return _without(docs, judge_perplexity(docs, trusted).where("not kept"))


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are very short or repeat themselves."""
    return _without(docs, judge_repetition(docs).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of whose words 5 % or more are benchmark passages."""
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where(is_contaminated()))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return encode_pieces(docs, model).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", drop_unlike_good_text),
    ("quality rules", drop_repetitive),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, each to what the one before stored."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{i}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
