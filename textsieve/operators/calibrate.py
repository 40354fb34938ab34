"""Turning a classifier's scores into probabilities that agree with what is observed.

Naive Bayes counts each word as independent evidence, so its probabilities lie
near 0 and 1 and say little about how often it is right. Isotonic regression on
mail that the model hasn't seen maps its log-odds to the observed share of the
class, without assuming more than that higher scores mean more of it.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.operators import class_sums as cs
from textsieve.operators.model import NUM_FEATURES, class_labels, load_model, save_model
from textsieve.session import is_missing

# Python workers run this module's functions; ship them by value so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Digits of the log-odds that count.
DIGITS = 6
# Shares of a class compared in a pass, and passes: 1 / 40^4 of the range is left.
STEPS = 40
PASSES = 4


def log_odds(scores: Column, labels: Sequence[str], positive: str) -> Column:
    """The score of ``positive`` less that of all other classes together, from an array of
    log scores; null if the model lacks the class or has no other."""
    if positive not in labels or len(labels) < 2:
        return F.lit(None).cast("double")
    at = list(labels).index(positive)
    others = F.filter(scores, lambda _, i: i != at)
    top = F.array_max(others)
    rest = F.aggregate(others, F.lit(0.0), lambda total, s: total + F.exp(s - top))
    return F.round(F.get(scores, F.lit(at)) - top - F.log(rest), DIGITS)


def held_out_log_odds(rows: DataFrame, fold_col: str, positive: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """``(label, log_odds)`` of each of ``rows`` (tokens, label and a fold) by a model of the other folds.

    Rows whose model lacks the class, or has no other, are left out.
    """
    features = cs.hashed(rows, num_features)
    models = {}
    for fold, rest in cs.without_each(cs.sums_by_group(features, num_features, fold_col)).items():
        models[fold] = [cs.bayes_model(rest) if positive in rest and len(rest) > 1 else None]

    def against_others(scores: np.ndarray, model: cs.BayesModel) -> np.ndarray:
        at = model.labels.index(positive)
        return scores[:, at] - np.logaddexp.reduce(np.delete(scores, at, axis=1), axis=1)

    found = cs.score_by_group(features, models, fold_col, ["label"], against_others, "double")
    return found.select("label", F.round(F.get("found", F.lit(0)), DIGITS).alias("log_odds")).where("log_odds IS NOT NULL")


def fit_calibration(held_out: DataFrame, positive: str) -> IsotonicRegressionModel | None:
    """The rising function of ``log_odds`` closest to the observed share of ``positive``; None without rows."""
    if held_out.isEmpty():
        return None
    points = held_out.select("log_odds", (F.col("label") == positive).cast("double").alias("observed"))
    return IsotonicRegression(featuresCol="log_odds", labelCol="observed", predictionCol="calibrated_probability").fit(points)


def save_calibrated(model: PipelineModel, calibration: IsotonicRegressionModel | None, path: str) -> None:
    """Save a classifier and its calibration together, replacing what is at ``path``."""
    save_model(model, f"{path}/classifier")
    if calibration is not None:
        calibration.write().overwrite().save(f"{path}/calibration")


def score_calibrated(df: DataFrame, path: str, positive: str) -> DataFrame:
    """``df``, which has raw ``text``, with ``predicted_label``, the ``log_odds`` of ``positive`` and
    its ``calibrated_probability``, by the classifier saved at ``path``.

    Both are null if the classifier can't tell the class from others.
    """
    model = load_model(f"{path}/classifier")
    odds = log_odds(vector_to_array("rawPrediction"), class_labels(model), positive)
    scored = model.transform(df).select(*df.columns, "predicted_label", odds.alias("log_odds"))
    try:
        calibration = IsotonicRegressionModel.load(f"{path}/calibration")
    except Exception as error:
        if not is_missing(error):
            raise
        return scored.withColumn("calibrated_probability", F.lit(None).cast("double"))
    # The regression takes no null.
    filled = calibration.transform(scored.withColumns({"__odds": F.col("log_odds"), "log_odds": F.coalesce("log_odds", F.lit(0.0))}))
    return filled.withColumns({
        "calibrated_probability": F.when(F.col("__odds").isNotNull(), F.col("calibrated_probability")),
        "log_odds": F.col("__odds")}).drop("__odds")


def class_share(scored: DataFrame, by: str, trained_share: float, probability_col: str = "calibrated_probability") -> DataFrame:
    """``(by, share)``: how much of each group belongs to the class, whatever its share in training.

    ``trained_share`` is the class's share of the mail behind the probabilities.
    The share is the most likely one: each row's evidence for the class is its
    probability against ``trained_share``. The likelihood has a single top, so
    its slope is taken at many shares in one pass over the rows, then at many
    between the two around the top. Null if every share does equally well.
    """
    if not 0 < trained_share < 1:
        return scored.select(by).distinct().withColumn("share", F.lit(None).cast("double"))
    g = F.col(probability_col)
    # Equal probabilities count together.
    rows = scored.groupBy(by, (g / trained_share).alias("with"), ((1 - g) / (1 - trained_share)).alias("without")).agg(
        F.count("*").alias("n")).checkpoint()
    found = rows.groupBy(by).agg(F.max(F.col("with") != F.col("without")).alias("tells")).withColumns(
        {"low": F.lit(0.0), "width": F.lit(1.0)})
    for _ in range(PASSES):
        steps = [F.col("low") + F.col("width") * i / STEPS for i in range(STEPS + 1)]

        def slope(share: Column) -> Column:
            likely = share * F.col("with") + (1 - share) * F.col("without")
            gain = F.col("with") - F.col("without")
            return F.sum(F.col("n") * F.when(likely > 0, gain / likely).otherwise(F.signum(gain) * float("inf")))

        # The top lies behind the last share where the likelihood still rises.
        rising = [F.coalesce((slope(step) > 0).cast("int"), F.lit(0)) for step in steps]
        found = rows.join(found, by).groupBy(by, "tells", "low", "width").agg(sum(rising[1:], rising[0]).alias("up")).select(
            by, "tells", (F.col("low") + F.col("width") * F.greatest(F.col("up") - 1, F.lit(0)) / STEPS).alias("low"),
            F.when((F.col("up") == 0) | (F.col("up") > STEPS), 0.0).otherwise(F.col("width") / STEPS).alias("width")).checkpoint()
    return found.select(by, F.when(F.col("tells"), F.col("low") + F.col("width") / 2).alias("share"))
