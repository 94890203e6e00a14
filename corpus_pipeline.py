"""From raw documents to token files for training.

Low-quality documents go, one document of each near-duplicate group stays,
documents that contain benchmark items go, sources are mixed to their target
weights, and the mix is written as token files.  Every stage reads what the
stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import contamination, mixing, near_duplicates, quality, token_files
from tidemark.llm.jobs import tokenizer_file
from tidemark.llm.tables import stored
from tidemark.sources.folder import TableFolder


#: Texts are handed to Python in batches of about this many bytes.  Spark's
#: default of 10,000 rows takes hundreds of MB beside the heap when texts are long.
BATCH_BYTES = 4 << 20


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    labels = TableFolder(spark, sf_dir).read("labels")
    return quality.drop_low_quality(docs, quality.trusted_documents(labels))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return contamination.drop_contaminated(docs, TableFolder(spark, sf_dir).read("benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts that the mix takes; what it takes twice comes in two rows."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return mixing.mix_texts(docs).withColumn("n_chars", length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix; place, length and checksum of each document."""
    return token_files.encode_corpus(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_clean),
    ("mixing sources", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again."""
    docs = TableFolder(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
