"""Corpus jobs over a folder of tables, with production settings.

Each takes ``(spark, folder)``; the folder holds ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings`` as ``<name>.parquet``.  Tokenizer files are looked
up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import contamination, exact_copies, language_model, mixing, near_duplicates, phrases
from tidemark.llm import quality, repeats, secret_scan, token_files, toxicity, url_rules, vector_codes
from tidemark.sources.folder import TableFolder

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: Rows of a file that are scored together by the language model.
BATCH_ROWS = 2048


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A fixed fold of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and quality verdict of every document."""
    tables = TableFolder(spark, folder)
    return quality.judge_quality(tables.read("documents"), quality.trusted_documents(tables.read("labels")))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = TableFolder(spark, folder).read("documents").select("doc_id", "source", "text")
    return mixing.plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are removed."""
    return repeats.find_repeats(TableFolder(spark, folder).read("documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in every document."""
    return secret_scan.find_secrets(TableFolder(spark, folder).read("documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def write_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, read back: place, length and checksum."""
    return token_files.encode_corpus(TableFolder(spark, folder).read("documents"), tokenizer_file("word_bpe_49k.json"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, on pairs of words."""
    return near_duplicates.link_near_duplicates(TableFolder(spark, folder).read("documents"), width=2)


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, and which."""
    tables = TableFolder(spark, folder)
    return contamination.find_items(tables.read("documents"), tables.read("benchmark"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(TableFolder(spark, folder).read("pages"), rules)


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a tenth is held out of training."""
    docs = TableFolder(spark, folder).read("documents")
    file = F.crc32(F.col("_metadata.file_path").cast("binary"))
    batch = file * 2**30 + F.floor(F.col("_metadata.row_index") / BATCH_ROWS)
    docs = docs.select("doc_id", "text", batch.alias("batch"))
    scores = language_model.score_texts(docs, fold(10) != 0, batch=F.col("batch"))
    return scores.select(
        "doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def score_toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third is held out of training."""
    tables = TableFolder(spark, folder)
    scores = toxicity.score_toxicity(tables.read("documents"), tables.read("labels").where(fold(3) != 1))
    return scores.select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def mine_corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of every language."""
    return phrases.mine_phrases(TableFolder(spark, folder).read("documents"))


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and the one that stays."""
    return exact_copies.find_copies(TableFolder(spark, folder).read("documents"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Short code of every embedding and what it loses."""
    return vector_codes.compress_vectors(TableFolder(spark, folder).read("embeddings"))
