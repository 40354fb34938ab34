"""Jobs that question the classifier and its training data: where to cut, which
words mislead it, which labels it doubts, how it ages and what feedback adds."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.functions.hashing import with_token_bucket
from textsieve.functions.normalize import normalize_column
from textsieve.functions.text import tokens_keep_empty
from textsieve.operators import calibrate as cal
from textsieve.operators import class_sums as sums
from textsieve.operators import corpus as C
from textsieve.operators import evaluate as ev
from textsieve.operators import model as M
from textsieve.operators import verdicts as V
from textsieve.operators.features import split_number, test_rows, train_rows
from textsieve.plans.common import holdout, labelled_mail, model_path, spam_model
from textsieve.plans.inbound import first_texts
from textsieve.session import read_table, small_batches, spread, work_path

POSITIVE = "spam"
FOLDS = 3
# The settings that tuning compares.
TUNED = {"num_features": [1500, 15000], "smoothing": [0.00001, 1.0], "model_types": ["multinomial", "bernoulli"]}
# The date that ends an envelope line, as in 'Mon Jan 5 09:12:33 2026'.
ENVELOPE_DATE = (r"(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) +(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
                 r" +\d{1,2} +\d{2}:\d{2}:\d{2} +(\d{4})\r?\z")
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def _stored(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to a new shared folder and read back, to be read often."""
    path = work_path(spark, "runs", job, uuid.uuid4().hex)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def spam_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(threshold_pct, tp, fn, fp, tn, recall_pct, precision_pct, false_positive_pct)``
    on held-out mail for spam cut-offs of 1 to 99 percent, to choose one."""
    return ev.threshold_curve(
        M.class_probability(spam_model(spark, data_dir), holdout(spark, data_dir), POSITIVE), "p", POSITIVE)


def error_driving_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, predicted_label, token, n_mails, term_count, pull)``: how much each
    token of wrongly classified held-out mail pulls towards the wrong class.

    ``pull`` is the token's occurrences times the difference of its bucket's
    log-likelihoods in both classes. Shows which further clean-up would help.
    """
    model = spam_model(spark, data_dir)
    wrong = M.predict(model, holdout(spark, data_dir)).where(
        (F.col("predicted_label") != F.col("label")) & F.col("label").isin(M.class_labels(model)))
    tokens = wrong.select("label", "predicted_label", tokens_keep_empty(normalize_column("text")).alias("tokens"))

    def counted(found: Column, mails: int, terms: int) -> Column:
        return F.transform(found, lambda t: F.struct(
            t.alias("token"), F.lit(mails).alias("mails"), F.lit(terms).alias("terms")))

    counts = tokens.select("label", "predicted_label", F.inline(F.concat(
        counted(F.col("tokens"), 0, 1), counted(F.array_distinct("tokens"), 1, 0)))).groupBy(
        "label", "predicted_label", "token").agg(F.sum("mails").alias("n_mails"), F.sum("terms").alias("term_count"))
    # One row per class and bucket, whatever the size of the corpus.
    weights = M.naive_bayes_table(spark, model)
    own = weights.select("label", "bucket", F.col("log_likelihood").alias("own"))
    other = weights.select(F.col("label").alias("predicted_label"), "bucket", F.col("log_likelihood").alias("other"))
    return (with_token_bucket(counts, "token").join(F.broadcast(own), ["label", "bucket"])
            .join(F.broadcast(other), ["predicted_label", "bucket"])
            .select("label", "predicted_label", "token", "n_mails", "term_count",
                    (F.col("term_count") * (F.col("other") - F.col("own"))).alias("pull")))


def _training_tokens(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The training mail's tokens, each mail with its fold; normalised once and stored."""
    train = train_rows(labelled_mail(spark, data_dir), "mail_id").select(
        "label", "text", (split_number("mail_id") % FOLDS).alias("fold"))
    return _stored(spark, sums.tokenized(train), job)


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(num_features, smoothing, model_type, n_rows, n_correct, accuracy_pct, rank)``: the
    classifier's settings, best first, by cross-validation on the training mail.

    The best choice is fitted on all training mail and saved.
    """
    found = sums.cross_validate(_training_tokens(spark, data_dir, "tune"), "fold", **TUNED)
    order = Window.orderBy(F.desc("n_correct"), "num_features", "smoothing", "model_type")  # one row per choice
    ranked = _stored(spark, found.select(
        "*", (100.0 * F.try_divide("n_correct", "n_rows")).alias("accuracy_pct"), F.row_number().over(order).alias("rank")), "tuned")
    best = ranked.where("rank = 1").select(*["num_features", "smoothing", "model_type"]).first()
    train = train_rows(labelled_mail(spark, data_dir), "mail_id")
    if best and not train.isEmpty():
        M.save_model(M.train_classifier(train, **best.asDict()), model_path(spark, data_dir, "tuned"))
    return ranked


def _calibrated(spark: SparkSession, data_dir: str) -> tuple[str, float | None]:
    """Calibrate the spam classifier and save both; returns their path and the spam share behind them."""
    held_out = _stored(spark, cal.held_out_log_odds(_training_tokens(spark, data_dir, "calibrate"), "fold", POSITIVE), "held_out")
    path = model_path(spark, data_dir, "calibrated")
    cal.save_calibrated(spam_model(spark, data_dir), cal.fit_calibration(held_out, POSITIVE), path)
    return path, held_out.agg(F.avg((F.col("label") == POSITIVE).cast("int"))).first()[0]


def calibrate_spam_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(mail_id, label, log_odds, calibrated_probability)``: held-out mail with spam
    probabilities that agree with the observed share of spam.

    The calibration is learned on training mail, each mail scored by a model that
    hasn't seen it, and saved with the classifier.
    """
    path, _ = _calibrated(spark, data_dir)
    return cal.score_calibrated(holdout(spark, data_dir), path, POSITIVE).select(
        "mail_id", "label", "log_odds", "calibrated_probability")


def monthly_inbound_spam_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(month, n_deliveries, n_called_spam, spam_share)``: how much of each month's mail is spam.

    Counting the mail called spam is wrong when the inbox has another share of
    spam than the training mail. ``spam_share`` allows for that.
    """
    path, trained = _calibrated(spark, data_dir)
    scored = _stored(spark, cal.score_calibrated(first_texts(spark, data_dir, ties=("received_at", "text")).select(
        F.date_format("received_at", "yyyy-MM").alias("month"), "text"), path, POSITIVE).drop("text"), "inbound_share")
    counts = scored.groupBy("month").agg(
        F.count("*").alias("n_deliveries"), F.count_if(F.col("predicted_label") == POSITIVE).alias("n_called_spam"))
    shares = cal.class_share(scored, "month", trained or 0.0)
    return counts.join(shares, "month").select(
        "month", "n_deliveries", "n_called_spam", F.round("share", 4).alias("spam_share"))


def _archived_mail(spark: SparkSession, data_dir: str, job: str, **extra: Column) -> DataFrame:
    """The labelled corpus with a further column for each of ``extra``."""
    messages = spread(read_table(spark, data_dir, "mbox_messages").select("archive_path", "byte_offset", "raw"))
    manifest = read_table(spark, data_dir, "archive_manifest")
    with small_batches(spark):
        return _stored(spark, C.build_corpus(manifest, messages.withColumns(extra), tuple(extra)), job)


def suspect_archive_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(list_position, archive_path, byte_offset, label, predicted_label, probability)``
    for archived messages whose archive's label the classifier contradicts.

    Each message is judged by a model of the other two thirds; equal messages
    share a third, so no model has seen what it judges. The models come from the
    thirds' sums, so the mail is normalised once.
    """
    corpus = _archived_mail(spark, data_dir, "suspect_labels", fold=split_number(C.message_id()) % FOLDS)
    mail = _stored(spark, sums.hashed(sums.tokenized(corpus), M.NUM_FEATURES), "suspect_labels")
    models = {fold: [sums.bayes_model(rest)]
              for fold, rest in sums.without_each(sums.sums_by_group(mail, M.NUM_FEATURES, "fold")).items()}
    keep = ["list_position", "archive_path", "byte_offset", "label"]
    judged = sums.score_by_group(mail, models, "fold", keep, sums.best_class_probability,
                                 "struct<label: string, probability: double>").withColumn("best", F.get("found", F.lit(0)))
    return judged.where(F.col("best.label") != F.col("label")).select(
        *keep, F.col("best.label").alias("predicted_label"), "best.probability")


def envelope_month(raw: Column) -> Column:
    """Year and month, as 'yyyy-MM', of the date ending a message's first line; null without one."""
    line = F.substring_index(raw.cast("string"), "\n", 1)
    name, year = F.regexp_extract(line, ENVELOPE_DATE, 1), F.regexp_extract(line, ENVELOPE_DATE, 2)
    number = ((F.instr(F.lit(MONTHS), name) + 2) / 3).cast("int").cast("string")
    return F.when(year != "", F.concat(year, F.lit("-"), F.lpad(number, 2, "0")))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(month, n_train, tp, fn, fp, tn, recall_pct, false_positive_pct)``: each
    month's archived mail, classified by a model of all earlier months.

    The first month only trains. Shows how the classifier holds up as mail changes.
    The models come from the months' sums, so the mail is counted once.
    """
    corpus = _archived_mail(spark, data_dir, "backtest", month=envelope_month(F.col("raw"))).where("month IS NOT NULL")
    mail = sums.hashed(_stored(spark, sums.tokenized(corpus.select("month", "label", "text")), "backtest"), M.NUM_FEATURES)
    by_month = sums.sums_by_group(mail, M.NUM_FEATURES, "month")
    earlier: sums.Sums = {}
    models, trained = {}, []
    for month in sorted(by_month):
        models[month] = [sums.bayes_model(earlier)]
        if earlier:
            trained.append((month, sum(c.rows for c in earlier.values())))
        earlier = sums.add(earlier, by_month[month])
    scored = sums.score_by_group(mail, models, "month", ["month", "label"], sums.best_class, "string").withColumn(
        "predicted_label", F.get("found", F.lit(0)))
    counts = ev.confusion_counts(scored, POSITIVE, by=("month",))
    return ev.rates_from_counts(counts.join(spark.createDataFrame(trained, "month string, n_train long"), "month")).select(
        "month", "n_train", "tp", "fn", "fp", "tn", "recall_pct", "false_positive_pct")


def retrain_with_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(model, test_set, tp, fn, fp, tn)``: the classifier before ('old') and
    after ('new') adding users' verdicts to its training mail, on held-out
    mail of the corpus and of the inbox. The new one is saved."""
    verdicts = V.current_verdicts(V.latest_verdicts(read_table(spark, data_dir, "verdicts")))
    first = first_texts(spark, data_dir, verdicts.select("delivery_id")).join(
        verdicts.select("delivery_id", F.col("verdict").alias("label")), "delivery_id")
    feedback = _stored(spark, first.select("delivery_id", "label", "text"), "feedback")

    train = train_rows(labelled_mail(spark, data_dir), "mail_id").select("label", "text").unionByName(
        train_rows(feedback, "delivery_id").select("label", "text"))
    path = work_path(spark, "runs", "retrained", uuid.uuid4().hex)
    M.save_model(M.train_classifier(train), path)
    models = {"old": spam_model(spark, data_dir), "new": M.load_model(path)}
    tests = {"corpus": holdout(spark, data_dir), "inbound": test_rows(feedback, "delivery_id")}
    out = None
    for name, model in models.items():
        for test_set, rows in tests.items():
            counts = ev.confusion_counts(M.predict(model, rows.select("label", "text")), POSITIVE).select(
                F.lit(name).alias("model"), F.lit(test_set).alias("test_set"), "tp", "fn", "fp", "tn")
            out = counts if out is None else out.unionByName(counts)
    return out
