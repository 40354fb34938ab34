"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of the table ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm.jaccard_join import drop_similar
from textsieve.llm.language_id import identify_language, train_dictionaries
from textsieve.llm.packing import pack_documents
from textsieve.llm.quality import clean_lines
from textsieve.llm.secret_scan import labelled_strings, redact, scan_secrets, train_random_string_model
from textsieve.session import read_table, work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    found = identify_language(docs, train_dictionaries(docs))
    return found.where(~F.col("lang_rejected")).select(docs.columns)


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of good quality, without their failing lines.

    Short documents are judged by their lines too, not dropped for their length.
    """
    kept = clean_lines(docs, min_words=1).where("kept")
    return kept.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}).select(
        docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_similar(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mask."""
    found = scan_secrets(docs, train_random_string_model(labelled_strings(docs)))
    return redact(found).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", clean),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each stored in a new folder."""
    folder = work_path(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
