"""Hold-out evaluation: class totals, confusion matrix, rates and report.

Each function is one aggregation over the scored rows, so the test set is
scanned and scored once per result, and counts are exact ``bigint`` values.
Rates are percentages; a rate whose denominator is zero is null.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATE_COLUMNS = ("recall_pct", "false_positive_pct", "prevalence_pct", "specificity_pct",
                "accuracy_pct")


def _is(col: str, value: str) -> Column:
    # Null-safe: a null label is never the positive class.
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def class_totals(scored: DataFrame, positive: str = "spam", label_col: str = "label") -> DataFrame:
    """``(positive_count, negative_count, total)`` over the scored rows."""
    pos = _is(label_col, positive)
    return scored.agg(F.count_if(pos).alias("positive_count"),
                      F.count_if(~pos).alias("negative_count"),
                      F.count(F.lit(1)).alias("total"))


def confusion_counts(scored: DataFrame, positive: str = "spam", label_col: str = "label",
                     predicted_col: str = "predicted_label", by: Sequence[str] = ()) -> DataFrame:
    """One row, or one for each value of ``by``: ``tp, fn, fp, tn, total`` for ``positive`` against the rest."""
    actual = _is(label_col, positive)
    pred = _is(predicted_col, positive)
    return scored.groupBy(*by).agg(
        F.count_if(actual & pred).alias("tp"),
        F.count_if(actual & ~pred).alias("fn"),
        F.count_if(~actual & pred).alias("fp"),
        F.count_if(~actual & ~pred).alias("tn"),
        F.count(F.lit(1)).alias("total"),
    )


def _pct(num: Column, den: Column) -> Column:
    return F.lit(100.0) * F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def rates_from_counts(counts: DataFrame, decimals: int | None = None) -> DataFrame:
    """Add the five rates to a ``tp, fn, fp, tn, total`` row.

    recall = TP/(TP+FN); false positive rate = FP/(FP+TN); prevalence =
    (TP+FN)/total; specificity = TN/(FP+TN); accuracy = (TP+TN)/total.
    With ``decimals`` they are rounded, halves away from zero.
    """
    tp, fn, fp, tn, total = (F.col(c) for c in ("tp", "fn", "fp", "tn", "total"))
    rates = {
        "recall_pct": _pct(tp, tp + fn),
        "false_positive_pct": _pct(fp, fp + tn),
        "prevalence_pct": _pct(tp + fn, total),
        "specificity_pct": _pct(tn, fp + tn),
        "accuracy_pct": _pct(tp + tn, total),
    }
    if decimals is not None:
        rates = {k: F.round(v, decimals) for k, v in rates.items()}
    return counts.select("*", *[v.alias(k) for k, v in rates.items()])


def classification_rates(scored: DataFrame, positive: str = "spam", label_col: str = "label",
                         predicted_col: str = "predicted_label") -> DataFrame:
    """The five unrounded rates, one row."""
    counts = confusion_counts(scored, positive, label_col, predicted_col)
    return rates_from_counts(counts).select(*RATE_COLUMNS)


def confusion_matrix(scored: DataFrame, classes: Sequence[str], label_col: str = "label",
                     predicted_col: str = "predicted_label") -> DataFrame:
    """``(actual_label, predicted_label, n)`` for every actual label present and
    every class in ``classes`` (the model's classes), with 0 for empty cells.

    Each actual label's counts are gathered, one for each class at most, and
    looked up for every class. A join would have Spark score the rows once more
    for each side and each check for null.
    """
    counts = (scored.groupBy(F.col(label_col).alias("actual_label"),
                             F.col(predicted_col).alias("predicted_label"))
              .agg(F.count(F.lit(1)).alias("n")))
    found = counts.groupBy("actual_label").agg(F.collect_list(F.struct("predicted_label", "n")).alias("found"))
    grid = found.select("actual_label", "found", F.explode(F.array(*[F.lit(c) for c in classes])).alias("predicted_label"))
    cell = F.get(F.filter("found", lambda f: f["predicted_label"] == F.col("predicted_label")), F.lit(0))
    return grid.select("actual_label", "predicted_label", F.coalesce(cell["n"], F.lit(0)).cast("bigint").alias("n"))


def evaluation_report(scored: DataFrame, positive: str = "spam", label_col: str = "label",
                      predicted_col: str = "predicted_label", decimals: int = 2) -> DataFrame:
    """Two rows, predicted 'spam' (the positive label) and 'other', with the
    actual counts, the total and the five rounded rates on both rows."""
    summary = rates_from_counts(confusion_counts(scored, positive, label_col, predicted_col),
                                decimals)
    rows = F.array(
        F.struct(F.lit(positive).alias("predicted_class"), F.col("tp").alias("actual_spam"),
                 F.col("fp").alias("actual_other")),
        F.struct(F.lit("other").alias("predicted_class"), F.col("fn").alias("actual_spam"),
                 F.col("tn").alias("actual_other")),
    )
    return summary.select(F.inline(rows), "total", *RATE_COLUMNS)


def threshold_curve(scored: DataFrame, probability_col: str, positive: str = "spam",
                    label_col: str = "label") -> DataFrame:
    """Counts and rates for calling a row ``positive`` from each whole percentage
    of ``probability_col``, 1 to 99.

    Rows are counted once, by how many thresholds they reach; the curve is
    added up from those at most 200 counts.
    """
    # Compared outside of a lambda function: Spark would score the row anew for each threshold inside of one.
    reached = sum((F.when(F.col(probability_col) >= t / 100, 1).otherwise(0) for t in range(2, 100)),
                  F.when(F.col(probability_col) >= 0.01, 1).otherwise(0))
    counts = scored.groupBy(_is(label_col, positive).alias("actual"), reached.alias("reached")).agg(
        F.count(F.lit(1)).alias("n"))
    groups = counts.agg(F.collect_list(F.struct("actual", "reached", "n")).alias("groups"))

    def total(actual: bool, called: bool) -> Column:
        fits = F.filter("groups", lambda g: (g["actual"] == actual) & (
            (g["reached"] >= F.col("threshold_pct")) == called))
        return F.aggregate(fits, F.lit(0).cast("bigint"), lambda a, g: a + g["n"])

    curve = groups.select("groups", F.explode(F.sequence(F.lit(1), F.lit(99))).alias("threshold_pct")).select(
        "threshold_pct", total(True, True).alias("tp"), total(True, False).alias("fn"),
        total(False, True).alias("fp"), total(False, False).alias("tn"))
    tp, fn, fp, tn = (F.col(c) for c in ("tp", "fn", "fp", "tn"))
    return curve.select("*", _pct(tp, tp + fn).alias("recall_pct"), _pct(tp, tp + fp).alias("precision_pct"),
                        _pct(fp, fp + tn).alias("false_positive_pct"))


def rate_intervals(scored: DataFrame, positive: str = "spam", draws: int = 20_000, seed: int = 42) -> DataFrame:
    """``(rate, value_pct, low_pct, high_pct)``: each rate with its 95 percent bootstrap interval.

    In a Poisson bootstrap each row counts a Poisson number of times with mean 1,
    so each of the four counts is Poisson with itself as the mean. They are drawn
    as such: the work doesn't grow with the rows, and their order doesn't matter.
    Draws that leave a rate undefined don't count.
    """
    counts = confusion_counts(scored, positive).first()
    cells = np.random.default_rng(seed).poisson([counts.tp, counts.fn, counts.fp, counts.tn], (draws, 4))
    table = pd.DataFrame(cells, columns=["tp", "fn", "fp", "tn"]).assign(total=cells.sum(1), drawn=True)
    table.loc[draws] = [*counts, False]
    rates = rates_from_counts(scored.sparkSession.createDataFrame(table))
    return rates.select("drawn", F.inline(F.array(*[
        F.struct(F.lit(name).alias("rate"), F.col(name).alias("pct")) for name in RATE_COLUMNS]))).groupBy("rate").agg(
        F.max(F.when(~F.col("drawn"), F.col("pct"))).alias("value_pct"),
        F.percentile(F.when(F.col("drawn"), F.col("pct")), F.lit(0.025)).alias("low_pct"),
        F.percentile(F.when(F.col("drawn"), F.col("pct")), F.lit(0.975)).alias("high_pct")).select(
        "rate", "value_pct", *[F.when(F.col("value_pct").isNotNull(), F.col(c)).alias(c) for c in ("low_pct", "high_pct")])
