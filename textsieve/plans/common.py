"""Shared inputs of the end-to-end jobs: tables in a data folder."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.operators.features import test_rows, train_rows
from textsieve.operators.model import load_model, save_model, train_classifier
from textsieve.session import input_tag, is_missing, read_table, spread, table_path, work_path


def labelled_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(mail_id, label, text)`` from the ``labelled_mail`` table."""
    return spread(read_table(spark, data_dir, "labelled_mail").select(
        "mail_id", "label", F.col("email_text").alias("text")))


def model_path(spark: SparkSession, data_dir: str, name: str = "spam_naive_bayes") -> str:
    """Where the default classifier trained on ``data_dir`` is saved.

    The path also names the state of the table's files (names, sizes and
    times), so a changed table never gets an earlier table's classifier.
    """
    files = read_table(spark, data_dir, "labelled_mail").select(F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")).distinct()
    state = files.agg(F.count("*"), F.bit_xor("file")).first()
    return work_path(spark, "models", name, input_tag(table_path(data_dir, "labelled_mail")), f"{state[0]}-{state[1]}")


# Classifiers this session has saved or loaded, by application and path, so
# that jobs run one after another do not read the same model files again.
_MODELS: dict[tuple[str, str], PipelineModel] = {}


def fit_spam_model(spark: SparkSession, data_dir: str, **params) -> tuple[PipelineModel, str]:
    """Fit the default classifier on the training rows of ``labelled_mail``,
    save it (replacing any earlier one) and return it with its path."""
    train = train_rows(labelled_mail(spark, data_dir), "mail_id")
    model = train_classifier(train, "text", "label", **params)
    path = model_path(spark, data_dir)
    save_model(model, path)
    _MODELS[(spark.sparkContext.applicationId, path)] = model
    return model, path


def _saved_spam_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str]:
    path = model_path(spark, data_dir)
    key = (spark.sparkContext.applicationId, path)
    model = _MODELS.get(key)
    if model is None:
        try:
            model = load_model(path)
        except Exception as error:
            if not is_missing(error):
                raise
            return fit_spam_model(spark, data_dir)  # none has been saved yet
        _MODELS[key] = model
    return model, path


def spam_model_path(spark: SparkSession, data_dir: str) -> str:
    """Path of the default classifier for ``data_dir``: the saved one when it
    exists, else one fitted and saved now.  Scoring jobs load it from there."""
    return _saved_spam_model(spark, data_dir)[1]


def spam_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The default classifier for ``data_dir`` as saved at its path (fitted
    and saved first when there is none)."""
    return _saved_spam_model(spark, data_dir)[0]


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ``labelled_mail`` rows with a label."""
    return test_rows(labelled_mail(spark, data_dir), "mail_id")
