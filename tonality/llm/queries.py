"""Corpus jobs over a folder of tables: `documents`, `labels`, `benchmark` and `embeddings`.

Each takes (spark, folder) and applies one operator to the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.batches import sized
from tonality.llm.decontaminate import find_benchmark_passages, is_contaminated
from tonality.llm.huffman import read_token_files, write_token_files
from tonality.llm.language_id import fit_languages, identify_language
from tonality.llm.lexical_search import rank_documents
from tonality.llm.near_duplicates import near_duplicates
from tonality.llm.packing import pack_documents
from tonality.llm.perplexity import judge_perplexity
from tonality.llm.pieces import encode_pieces
from tonality.llm.repetition import judge_repetition
from tonality.llm.token_lengths import at_every_length, length_histogram, with_suffix_sums
from tonality.llm.toxicity import fit_toxicity, score_toxicity
from tonality.llm.whitening import whiten
from tonality.operators.lineage import run_folder
from tonality.sources.tables import read_table


def _tokenizer_file(folder: str | None, name: str) -> bytes:
    """A vocabulary file from `folder`, or else from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _share(parts: int):
    """A document's part, 0 to `parts` - 1, from its id: the same in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, root, "documents")
    labels = sized(read_table(spark, root, "labels").select("doc_id", "toxic"))
    model = fit_toxicity(docs.select("doc_id", "text").where(_share(3) != 1).join(labels, "doc_id"))
    return score_toxicity(docs, model).withColumn("held_out", _share(3) == 1)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(_share(5) != 0))
    return identify_language(docs, model).withColumn("held_out", _share(5) == 0)


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """What repeats within every document, and whether it passes the repetition rules."""
    return judge_repetition(read_table(spark, root, "documents"))


def document_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document through the SentencePiece codec: the number and digest of its ids and the digest of the text they decode to."""
    model = _tokenizer_file(tokenizers, "piece_bpe_32k.model")
    found = encode_pieces(read_table(spark, root, "documents"), model)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        "n_corrected",
    )


def document_token_files(spark: SparkSession, root: str, tokenizers: str | None = None, end_id: int = 1) -> DataFrame:
    """Every document's ids written to Huffman-coded token files and read back: where they start, how many, and their checksum."""
    folder = run_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), _tokenizer_file(tokenizers, "word_bpe_49k.json").decode(), end_id, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's perplexity under a model of the documents labelled as good, and whether its language's limit lets it pass."""
    trusted = read_table(spark, root, "labels").where("quality = 1")
    return judge_perplexity(read_table(spark, root, "documents"), trusted)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The groups of documents that share 85 % of their 3-word shingles, one document of each group kept."""
    return near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)


def documents_with_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, from which items, and whether that is 5 % or more."""
    found = find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )


def document_token_lengths(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """For each encoded length of a document: how many have it, and what a context of that length holds of the whole table."""
    histogram = length_histogram(read_table(spark, root, "documents"), _tokenizer_file(tokenizers, "word_bpe_49k.json").decode())
    return at_every_length(with_suffix_sums(histogram))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's first 32 whitened components, one per row, with their shares of the variance."""
    found = whiten(read_table(spark, root, "embeddings"), components=32)
    by_component = found.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
    return by_component.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("at")).alias("explained"), "identity_error"
    )


def documents_for_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents whose terms match each benchmark item best."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=20)


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None, end_id: int = 0, size: int = 2048) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens: its pieces, their checksums, sequences and offsets."""
    found = pack_documents(read_table(spark, root, "documents"), _tokenizer_file(tokenizers, "word_bpe_49k.json").decode(), end_id, size)
    return found.select("doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
