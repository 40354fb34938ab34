"""Jobs over the labelled CSV corpus: reading it permissively or strictly,
setting malformed records aside, writing it, and the end-to-end
path from CSV to an evaluated, saved classifier.

``corpus_lines`` holds one CSV record per row with its line number, so the
records are parsed in place with the reader's own rules (``from_csv``) and
keep their line numbers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.operators import evaluate as ev
from textsieve.operators import model as M
from textsieve.operators.features import test_rows, train_rows
from textsieve.session import input_tag, read_table, table_path, work_path
from textsieve.sources.csv_corpus import (malformed_lines, parse_corpus_lines, read_corpus_csv,
                                          register_corpus, write_corpus_csv)

CORPUS_VIEW = "labelled_corpus"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines").select("line_no", "line")


def load_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, label, text)`` for every non-blank record, malformed ones
    kept permissively; also registered as the SQL view ``labelled_corpus``."""
    rows = parse_corpus_lines(_lines(spark, data_dir))
    return register_corpus(rows, CORPUS_VIEW, cache=False)


def read_corpus_csv_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, label, text)`` for records with exactly two fields."""
    return parse_corpus_lines(_lines(spark, data_dir), drop_malformed=True)


def corpus_csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, line, n_fields)`` for records without exactly two fields,
    written to a quarantine folder apart from the parsed corpus."""
    lines = _lines(spark, data_dir)
    run = work_path(spark, "runs", "csv_quarantine", uuid.uuid4().hex)
    malformed_lines(lines).write.parquet(f"{run}/quarantine")
    parse_corpus_lines(lines, drop_malformed=True).write.parquet(f"{run}/corpus")
    return spark.read.parquet(f"{run}/quarantine")


def write_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``(label, email_text)`` of every labelled mail as headerless CSV,
    then read the folder back: ``(label, email_text)``."""
    mail = read_table(spark, data_dir, "labelled_mail")
    folder = work_path(spark, "runs", "labelled_csv", uuid.uuid4().hex)
    write_corpus_csv(mail, folder, mode="append", text_col="email_text")
    back = read_corpus_csv(spark, folder)
    return back.select("label", F.col("text").alias("email_text"))


def train_evaluate_spam_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV corpus, split 70/30 by line number, fit the pipeline
    (normalisation as its first stage) on the training rows, save it
    (replacing any earlier one), score the held-out rows and report counts
    and rates rounded to two decimals."""
    corpus = parse_corpus_lines(_lines(spark, data_dir)).filter(F.col("label").isNotNull())
    model = M.train_classifier(train_rows(corpus, "line_no"), "text", "label")
    path = work_path(spark, "models", "csv_spam_naive_bayes",
                     input_tag(table_path(data_dir, "corpus_lines")))
    M.save_model(model, path)
    scored = M.predict(model, test_rows(corpus, "line_no"))
    return ev.rates_from_counts(ev.confusion_counts(scored, "spam"), decimals=2)


def csv_to_spam_model(spark: SparkSession, csv_path: str, model_path: str) -> DataFrame:
    """Train the classifier from the CSV files at ``csv_path`` and save it at
    ``model_path``, replacing any earlier one.

    Every line is a record by itself. Rows are split by their text, so equal
    texts never stand on both sides. Returns one row: ``n_train``, ``n_test``,
    ``tp``, ``fn``, ``fp``, ``tn`` and the five rates of the held-out rows.
    """
    lines = spark.read.text(csv_path)
    corpus = parse_corpus_lines(lines, "value", keep=())
    key = F.coalesce("text", F.lit(""))
    train = train_rows(corpus, key)
    M.save_model(M.train_classifier(train), model_path)
    scored = M.predict(M.load_model(model_path), test_rows(corpus, key))
    rates = ev.rates_from_counts(ev.confusion_counts(scored, "spam"))
    return rates.select(F.lit(train.count()).cast("bigint").alias("n_train"), F.col("total").alias("n_test"),
                        "tp", "fn", "fp", "tn", *ev.RATE_COLUMNS)
