"""Models made from sums against refitted ones, calibration, shares and learning from verdicts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from textsieve.operators import calibrate
from textsieve.operators import class_sums as cs
from textsieve.operators import model as M
from textsieve.streaming import learning

WORDS = {"spam": "win free money offer click now".split(), "not_spam": "meeting lunch report see you now".split(),
         "promo": "sale offer shop new now".split()}


@pytest.fixture(scope="module")
def mail(spark):
    """Made-up mail with a fold for each."""
    rng = random.Random(1)
    rows = []
    for i in range(240):
        label = rng.choice(["spam", "spam", "not_spam", "promo"])
        words = rng.choices(WORDS[label] + WORDS[rng.choice(list(WORDS))], k=rng.randint(0, 9))
        rows.append((i, label, " ".join(words) or None, i % 3))
    return spark.createDataFrame(rows, "id long, label string, text string, fold int").cache()


def test_cross_validation_equals_refitting(spark, mail):
    smoothing = [0.00001, 1.0]
    got = cs.cross_validate(cs.tokenized(mail), "fold", [50], smoothing, ["multinomial", "bernoulli"]).collect()
    assert len(got) == 4
    for r in got:
        right = 0
        for fold in range(3):
            model = M.train_classifier(mail.where(F.col("fold") != fold), num_features=50, smoothing=r.smoothing,
                                       model_type=r.model_type)
            right += M.predict(model, mail.where(F.col("fold") == fold)).where("predicted_label = label").count()
        assert (r.n_rows, r.n_correct) == (240, right)


def test_sums_add_up_to_the_fitted_model(spark, mail):
    groups = cs.sums_by_group(cs.hashed(cs.tokenized(mail), 1500), 1500, "fold")
    every = cs.add(cs.add(groups[0], groups[1]), groups[2])
    fitted, summed = M.train_classifier(mail), cs.saveable_model(spark, every)
    assert M.class_labels(fitted) == M.class_labels(summed)
    scores = [M.predict(m, mail).orderBy("id").toPandas() for m in (fitted, summed)]
    assert (scores[0].predicted_label == scores[1].predicted_label).all()
    assert np.allclose(scores[0].probability_of_prediction, scores[1].probability_of_prediction)
    assert cs.add(every, every, -1) == {}
    assert cs.bayes_model({}) is None and cs.model_table(spark, {}).count() == 0


def _rising_fit(points):
    """Pool neighbours until the means never fall."""
    pools = []
    for x in sorted({x for x, _ in points}):
        pools.append([[x], [y for z, y in points if z == x]])
        while len(pools) > 1 and np.mean(pools[-2][1]) >= np.mean(pools[-1][1]):
            last = pools.pop()
            pools[-1] = [pools[-1][0] + last[0], pools[-1][1] + last[1]]
    return zip(*[(x, np.mean(ys)) for xs, ys in pools for x in xs])


def test_calibration(spark, mail, scratch):
    held_out = calibrate.held_out_log_odds(cs.tokenized(mail), "fold", "spam")
    points = [(r.log_odds, float(r.label == "spam")) for r in held_out.collect()]
    assert len(points) == 240
    calibrate.save_calibrated(M.train_classifier(mail), calibrate.fit_calibration(held_out, "spam"), scratch)
    got = calibrate.score_calibrated(mail, scratch, "spam").collect()
    xs, ys = _rising_fit(points)
    assert np.allclose([r.calibrated_probability for r in got], np.interp([r.log_odds for r in got], xs, ys))
    p = M.class_probability(M.load_model(f"{scratch}/classifier"), mail, "spam").collect()
    assert np.allclose([r.p for r in p], [1 / (1 + np.exp(-r.log_odds)) for r in got], atol=1e-6)


def test_calibration_without_the_class(spark, mail, scratch):
    rows = mail.where("label != 'spam'")
    held_out = calibrate.held_out_log_odds(cs.tokenized(rows), "fold", "spam")
    assert calibrate.fit_calibration(held_out, "spam") is None
    calibrate.save_calibrated(M.train_classifier(rows), None, scratch)
    assert {(r.log_odds, r.calibrated_probability) for r in calibrate.score_calibrated(mail, scratch, "spam").collect()} == {(None, None)}


def test_share_of_a_class_is_recovered(spark):
    rng = np.random.default_rng(2)
    rows = []
    for share in (0.1, 0.5, 0.8):  # evidence from two known distributions, trained with a share of 0.4
        x = np.where(rng.random(4000) < share, 1, -1) + rng.standard_normal(4000)
        rows += [(str(share), float(p)) for p in 1 / (1 + np.exp(-2 * x - np.log(0.4 / 0.6)))]
    rows += [("even", 0.4)] * 3 + [("all", 1.0), ("none", 0.0)]
    table = spark.createDataFrame(rows, "month string, calibrated_probability double")
    got = {r.month: r.share for r in calibrate.class_share(table, "month", 0.4).collect()}
    assert (got.pop("even"), got.pop("all"), got.pop("none")) == (None, 1.0, 0.0)
    assert all(abs(got[m] - float(m)) < 0.04 for m in got)
    assert {r.share for r in calibrate.class_share(table, "month", 0.0).collect()} == {None}


VERDICTS = [(1, "spam", 1), (2, "spam", 1), (3, "not_spam", 1), (1, "spam", 1), (1, None, 2), (2, "not_spam", 3),
            (4, " Spam", 1), (5, "spam", 1), (5, "not_spam", 1), (9, "spam", 1), (6, "new", 1), (6, "spam", 2), (2, "spam", 2)]


@pytest.mark.parametrize("cuts", [[0, 13], [0, 3, 7, 13], [0, 6, 13]])
def test_verdicts_in_any_batches_give_the_same_sums(spark, scratch, cuts):
    """Changed, withdrawn and conflicting verdicts, and a batch that is repeated after a stop."""
    texts = spark.createDataFrame([(i, f"mail {i} now") for i in range(1, 8)], "delivery_id long, text string")
    first = {"spam": cs.ClassSums(1, np.ones(1500, int), np.ones(1500, int))}
    learning.save_sums(spark, f"{scratch}/sums/-1", first)
    learn = learning.verdict_learner(scratch, lambda ids: texts.join(ids, "delivery_id", "left_semi"))
    rows = VERDICTS if len(cuts) < 4 else VERDICTS[::-1]
    for batch, (a, b) in enumerate(zip(cuts, cuts[1:])):
        verdicts = spark.createDataFrame([(d, v, at, "user") for d, v, at in rows[a:b]],
                                         "delivery_id long, verdict string, decided_at long, source string")
        learn(verdicts, batch)
        learn(verdicts, batch)
    current = texts.join(spark.createDataFrame([(2, "not_spam"), (3, "not_spam"), (4, " Spam"), (6, "spam")],
                                               "delivery_id long, label string"), "delivery_id").withColumn("all", F.lit(0))
    want = cs.add(first, cs.sums_by_group(cs.hashed(cs.tokenized(current), 1500), 1500, "all")[0])
    got = learning.latest_sums(spark, scratch)
    assert {k: s.rows for k, s in got.items()} == {k: s.rows for k, s in want.items()}
    for label, sums in want.items():
        assert (sums.terms == got[label].terms).all() and (sums.mails == got[label].mails).all()
