"""Jobs that question the classifier, against plain recomputations."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from textsieve.operators import evaluate as ev
from textsieve.plans import classifier, model_checks


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


def test_threshold_curve(spark):
    rows = [("spam", 0.995), ("spam", 0.5), ("spam", 0.0), ("ham", 0.07), (None, 0.29), ("ham", 1.0)] * 3
    table = spark.createDataFrame(rows, "label string, p double")
    found = {r.threshold_pct: r for r in ev.threshold_curve(table, "p").collect()}
    assert sorted(found) == list(range(1, 100))
    for t, r in found.items():
        want = Counter((label == "spam", p >= t / 100) for label, p in rows)
        assert (r.tp, r.fn, r.fp, r.tn) == tuple(want[k] for k in (
            (True, True), (True, False), (False, True), (False, False)))
        assert r.recall_pct == pytest.approx(100 * r.tp / 9)
    empty = ev.threshold_curve(table.limit(0), "p").collect()
    assert len(empty) == 99 and empty[0].tp == 0 and empty[0].recall_pct is None


def test_curve_on_held_out_mail(spark, data):
    rows = model_checks.spam_threshold_curve(spark, data).collect()
    total = classifier.class_totals(spark, data).first()
    assert all(r.tp + r.fn == total.positive_count and r.fp + r.tn == total.negative_count for r in rows)


def test_error_driving_tokens_add_up(spark, data):
    """The words' pull explains why the wrong class won."""
    params = classifier.train_spam_model(spark, data)
    prior = {r.label: r.log_prior for r in params.select("label", "log_prior").distinct().collect()}
    wrong = Counter((r.label, r.predicted_label) for r in classifier.predict_holdout(spark, data).collect()
                    if r.label != r.predicted_label and r.label in prior)
    pull = Counter()
    for r in model_checks.error_driving_tokens(spark, data).collect():
        pull[r.label, r.predicted_label] += r.pull
        assert 1 <= r.n_mails <= min(r.term_count, wrong[r.label, r.predicted_label])
    assert set(pull) == set(wrong)
    for (label, predicted), n in wrong.items():
        assert pull[label, predicted] + n * (prior[predicted] - prior[label]) >= -1e-6


def test_envelope_month(spark):
    lines = {b"From a@b.test Mon Jan 5 09:12:33 2026\nx": "2026-01", b"From a Tue Dec  1 00:00:00 2025\r\nx": "2025-12",
             b"From a\nMon Jan 5 09:12:33 2026": None, b"": None, b"From \xff Sun Jun 7 10:00:00 2026": "2026-06"}
    table = spark.createDataFrame([(bytearray(k),) for k in lines], "raw binary")
    assert [r[0] for r in table.select(model_checks.envelope_month(F.col("raw"))).collect()] == list(lines.values())


def test_backtest_counts_add_up(spark, data):
    rows = sorted(model_checks.monthly_backtest(spark, data).collect())
    assert len(rows) > 1
    for a, b in zip(rows, rows[1:]):
        assert a.month < b.month and b.n_train == a.n_train + a.tp + a.fn + a.fp + a.tn


def test_suspect_labels_equal_fitted_models(spark, data, monkeypatch):
    """Models from sums judge as fitted ones do, without fitting any."""
    corpus = model_checks._archived_mail(
        spark, data, "test", fold=model_checks.split_number(model_checks.C.message_id()) % model_checks.FOLDS)
    want = {}
    for fold in range(model_checks.FOLDS):
        model = model_checks.M.train_classifier(corpus.where(F.col("fold") != fold))
        for r in model_checks.M.predict(model, corpus.where(F.col("fold") == fold)).collect():
            if r.predicted_label != r.label:
                want[r.list_position, r.byte_offset] = r.predicted_label, pytest.approx(r.probability_of_prediction)
    monkeypatch.setattr(model_checks.M, "train_classifier", None)
    found = model_checks.suspect_archive_labels(spark, data).collect()
    assert {(r.list_position, r.byte_offset): (r.predicted_label, r.probability) for r in found} == want


def test_suspect_labels_contradict(spark, data):
    rows = model_checks.suspect_archive_labels(spark, data).collect()
    assert rows and all(r.label != r.predicted_label and 0 < r.probability <= 1 for r in rows)
    assert len({(r.list_position, r.byte_offset) for r in rows}) == len(rows)


def test_retraining_keeps_the_test_sets(spark, data):
    rows = {(r.model, r.test_set): r for r in model_checks.retrain_with_verdicts(spark, data).collect()}
    assert len(rows) == 4
    for name in ("corpus", "inbound"):
        old, new = rows["old", name], rows["new", name]
        assert (old.tp + old.fn, old.fp + old.tn) == (new.tp + new.fn, new.fp + new.tn)
