"""Training, scoring and evaluating the spam classifier on ``labelled_mail``
and on the shared ``documents`` table.

Every job splits by a hash of the id (70% train), fits the default pipeline
on the training rows only and scores the held-out rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.operators import evaluate as ev
from textsieve.operators import model as M
from textsieve.operators.features import test_rows, train_rows
from textsieve.plans.common import fit_spam_model, holdout, labelled_mail, spam_model
from textsieve.session import read_table, spread

POSITIVE = "spam"


def train_spam_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the default classifier; return its parameters as
    ``(label, label_index, bucket, log_prior, log_likelihood)``."""
    model, _ = fit_spam_model(spark, data_dir)
    return M.naive_bayes_table(spark, model)


def _holdout_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    model = spam_model(spark, data_dir)
    return M.predict(model, holdout(spark, data_dir))


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(mail_id, label, predicted_label, probability)`` for held-out rows."""
    scored = _holdout_scored(spark, data_dir)
    return scored.select("mail_id", "label", "predicted_label",
                         F.col("probability_of_prediction").alias("probability"))


def class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(positive_count, negative_count, total)`` of the held-out rows."""
    return ev.class_totals(holdout(spark, data_dir), POSITIVE)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(actual_label, predicted_label, n)`` with empty cells as 0."""
    model = spam_model(spark, data_dir)
    scored = M.predict(model, holdout(spark, data_dir))
    return ev.confusion_matrix(scored, M.class_labels(model))


def classification_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, false-positive rate, prevalence, specificity and accuracy (%)."""
    return ev.classification_rates(_holdout_scored(spark, data_dir), POSITIVE)


def holdout_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(rate, value_pct, low_pct, high_pct)``: the hold-out rates with 95 percent
    intervals, to tell a real change of the classifier from chance."""
    return ev.rate_intervals(_holdout_scored(spark, data_dir), POSITIVE)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-row report: predicted spam and other, with rounded rates."""
    return ev.evaluation_report(_holdout_scored(spark, data_dir), POSITIVE)


def spam_indicative_buckets(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``(rank, bucket, llr)``: buckets whose likelihood most favours spam.

    Computed from the model's parameter table (classes x buckets rows);
    empty when either 'spam' or 'not_spam' is not a training class.
    """
    model = spam_model(spark, data_dir)
    params = M.naive_bayes_table(spark, model)
    spam = params.filter(F.col("label") == "spam").select("bucket", F.col("log_likelihood").alias("s"))
    ham = params.filter(F.col("label") == "not_spam").select("bucket", F.col("log_likelihood").alias("h"))
    llr = spam.join(ham, "bucket").select("bucket", (F.col("s") - F.col("h")).alias("llr"))
    ranked = llr.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("llr").desc(), F.col("bucket").asc())))
    return ranked.filter(F.col("rank") <= k).select(F.col("rank").cast("int"), "bucket", "llr")


def _variant_predictions(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    mail = labelled_mail(spark, data_dir)
    model = M.train_classifier(train_rows(mail, "mail_id"), "text", "label", **params)
    return M.predict(model, test_rows(mail, "mail_id"))


def fit_bernoulli_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of Naive Bayes on term presence."""
    scored = _variant_predictions(spark, data_dir, model_type="bernoulli")
    return scored.select("mail_id", "label", "predicted_label")


def train_tfidf_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of multinomial Naive Bayes on tf-idf weights
    (document frequencies from the training rows)."""
    scored = _variant_predictions(spark, data_dir, tf_idf=True)
    return scored.select("mail_id", "label", "predicted_label")


def train_logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions with logistic regression as the classifier stage."""
    mail = labelled_mail(spark, data_dir)
    model = M.fit_logistic(train_rows(mail, "mail_id"), "text", "label")
    scored = M.predict(model, test_rows(mail, "mail_id"))
    return scored.select("mail_id", "label", "predicted_label",
                         F.col("probability_of_prediction").alias("probability"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))


def quality_labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, label, text)``: documents with a quality label; quality 0 is spam."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    docs = _documents(spark, data_dir)
    return docs.join(labels, "doc_id").select(
        "doc_id", F.when(F.col("quality") == 0, F.lit("spam")).otherwise(F.lit("not_spam")).alias("label"),
        "text")


def document_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_train, n_test, tp, fn, fp, tn)`` of the default classifier on documents."""
    rows = quality_labelled_documents(spark, data_dir)
    train = train_rows(rows, "doc_id")
    model = M.train_classifier(train, "text", "label")
    scored = M.predict(model, test_rows(rows, "doc_id"))
    counts = ev.confusion_counts(scored, POSITIVE)
    n_train = train.count()
    return counts.select(F.lit(n_train).cast("bigint").alias("n_train"),
                         F.col("total").alias("n_test"), "tp", "fn", "fp", "tn")


def language_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the default classifier predicting document language."""
    docs = _documents(spark, data_dir).select("doc_id", F.col("lang").alias("label"), "text")
    model = M.train_classifier(train_rows(docs, "doc_id"), "text", "label")
    scored = M.predict(model, test_rows(docs, "doc_id"))
    return ev.confusion_matrix(scored, M.class_labels(model))
