"""Naive Bayes models made from sums that can be added and taken away.

A Naive Bayes model depends on its training mail only through a few counts for
each class: its rows, and for each feature bucket its terms and the rows that
have it. Kept by group, such as a fold or a month, these sums give the model of
any choice of groups without reading the mail again.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.normalize import normalize_column
from textsieve.functions.text import tokens_keep_empty
from textsieve.operators.model import FEATURES, LABEL_INDEX, PREDICTED, SMOOTHING, build_pipeline

# Python workers run this module's functions; ship them by value so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tokenized(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """``rows`` with the text replaced by its ``tokens``, made as the classifier makes them."""
    return rows.withColumn("tokens", tokens_keep_empty(normalize_column(text_col))).drop(text_col)


def hashed(rows: DataFrame, num_features: int) -> DataFrame:
    """``rows`` with ``tokens`` replaced by features: ``buckets``, and ``terms``, the count in each."""
    vectors = HashingTF(inputCol="tokens", outputCol="__tf", numFeatures=num_features).transform(rows)
    vector = F.unwrap_udt("__tf")
    return vectors.withColumns({"buckets": vector["indices"], "terms": vector["values"]}).drop("tokens", "__tf")


@dataclass
class ClassSums:
    """The sums of one class: its rows and, by bucket, its terms and the rows that have it."""

    rows: int = 0
    terms: np.ndarray | int = field(default=0)
    mails: np.ndarray | int = field(default=0)

    def plus(self, other: ClassSums, sign: int = 1) -> ClassSums:
        return ClassSums(self.rows + sign * other.rows, self.terms + sign * other.terms, self.mails + sign * other.mails)


Sums = dict[str, ClassSums]


def add(left: Sums, right: Sums, sign: int = 1) -> Sums:
    """The sums of both sets of mail, or with ``sign=-1`` of the left without the right. Classes without rows go."""
    found = {label: left.get(label, ClassSums()).plus(right.get(label, ClassSums()), sign) for label in {*left, *right}}
    return {label: sums for label, sums in found.items() if sums.rows}


def sums_by_group(features: DataFrame, num_features: int, group_col: str, label_col: str = "label") -> dict[object, Sums]:
    """The sums of each group and class of ``features``, as made by :func:`hashed`.

    Counted on the executors. What comes back has a row for each group, class
    and bucket in use, however much mail there is.
    """
    keys = [F.col(group_col).alias("group"), F.col(label_col).alias("label")]
    # A row of its own, in bucket -1, counts each mail, also one without terms.
    cells = features.select(*keys, F.explode(F.concat(
        F.array(F.struct(F.lit(-1).alias("bucket"), F.lit(0.0).alias("terms"))),
        F.arrays_zip(F.col("buckets").alias("bucket"), F.col("terms").alias("terms")))).alias("cell"))
    counted = cells.groupBy("group", "label", "cell.bucket").agg(
        F.sum("cell.terms").cast("long").alias("terms"), F.count("*").alias("mails")).toPandas()
    found: dict[object, Sums] = {}
    for (group, label), cell in counted.groupby(["group", "label"], sort=False):
        sums = ClassSums(0, np.zeros(num_features, np.int64), np.zeros(num_features, np.int64))
        own = cell["bucket"].to_numpy()
        sums.rows = int(cell["mails"].to_numpy()[own < 0][0])
        for name in ("terms", "mails"):
            getattr(sums, name)[own[own >= 0]] = cell[name].to_numpy()[own >= 0]
        found.setdefault(group, {})[label] = sums
    return found


@dataclass
class BayesModel:
    """Log-probabilities of a Naive Bayes model; classes by falling training count, then by name."""

    labels: list[str]
    prior: np.ndarray
    weights: np.ndarray  # class by bucket
    binary: bool

    def scores(self, buckets: np.ndarray, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Each mail's score for each class; a mail's features begin at ``starts``."""
        mail = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(buckets))))
        if self.binary:
            terms = np.ones(len(terms))
        return self.prior + np.stack([
            np.bincount(mail, row[buckets] * terms, minlength=len(starts)) for row in self.weights], axis=1)


def bayes_model(sums: Sums, smoothing: float = SMOOTHING, model_type: str = "multinomial") -> BayesModel | None:
    """The model that fitting on the summed mail gives; None without mail."""
    if not sums:
        return None
    labels = sorted(sums, key=lambda label: (-sums[label].rows, label))
    rows = np.array([sums[label].rows for label in labels], float)
    prior = np.log(rows + smoothing) - np.log(rows.sum() + smoothing * len(labels))
    if model_type == "multinomial":
        terms = np.array([sums[label].terms for label in labels], float)
        weights = np.log(terms + smoothing) - np.log(terms.sum(1, keepdims=True) + terms.shape[1] * smoothing)
        return BayesModel(labels, prior, weights, False)
    mails = np.array([sums[label].mails for label in labels], float)
    total = np.log(rows + 2 * smoothing)[:, None]
    present, absent = np.log(mails + smoothing) - total, np.log(rows[:, None] - mails + smoothing) - total
    return BayesModel(labels, prior + absent.sum(1), present - absent, True)


def score_by_group(features: DataFrame, models: dict[object, list[BayesModel | None]], group_col: str, keep: list[str],
                   result: Callable[[np.ndarray, BayesModel], np.ndarray], kind: str) -> DataFrame:
    """Score each mail of ``features`` by all models that ``models`` has for its group.

    ``result(scores, model)`` gives one value of type ``kind`` for each mail.
    Returns the columns ``keep`` and ``found``, the array of all models' values
    (null where there is no model). The models go to the executors with the job:
    classes by buckets numbers each.
    """
    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for group, mails in frame.groupby(group_col, sort=False):
                sizes = mails["buckets"].map(len).to_numpy()
                buckets, terms = (np.concatenate(mails[c].to_numpy()) for c in ("buckets", "terms"))
                starts = np.cumsum(sizes) - sizes
                found = [[None] * len(mails) if model is None else result(model.scores(buckets, terms, starts), model).tolist()
                         for model in models[group]]
                yield mails[keep].assign(found=list(zip(*found, strict=True)))

    fields = [f"`{c}` {features.schema[c].dataType.simpleString()}" for c in keep]
    return features.select(*dict.fromkeys([*keep, group_col, "buckets", "terms"])).mapInPandas(
        score, ", ".join([*fields, f"found array<{kind}>"]))


def best_class(scores: np.ndarray, model: BayesModel) -> np.ndarray:
    """The class with the highest score, the first of equal ones."""
    return np.array(model.labels, object)[scores.argmax(axis=1)]


def best_class_probability(scores: np.ndarray, model: BayesModel) -> np.ndarray:
    """The class with the highest score and its probability, as ``label`` and ``probability``."""
    share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    return np.array([{"label": label, "probability": p} for label, p in zip(
        best_class(scores, model).tolist(), share.tolist(), strict=True)], object)


def saveable_model(spark: SparkSession, sums: Sums, smoothing: float = SMOOTHING) -> PipelineModel:
    """The multinomial classifier of ``sums`` as a pipeline that scores raw text.

    Equal to one fitted on the summed mail: two weighted rows for each class
    have the same sums as all of its mail.
    """
    labels = bayes_model(sums, smoothing).labels
    rows = []
    for i, label in enumerate(labels):
        own = sums[label]
        used = np.flatnonzero(own.terms)
        rows.append((float(i), Vectors.sparse(len(own.terms), used.tolist(), own.terms[used].astype(float).tolist()), 1.0))
        rows.append((float(i), Vectors.sparse(len(own.terms), [], []), own.rows - 1.0))
    table = spark.createDataFrame(rows, [LABEL_INDEX, FEATURES, "weight"])
    normalizer, indexer, tokenizer, hasher, bayes = build_pipeline(
        num_features=len(sums[labels[0]].terms), smoothing=smoothing).getStages()
    known = StringIndexerModel.from_labels(labels, indexer.getInputCol(), LABEL_INDEX, "keep")
    return PipelineModel([normalizer, known, tokenizer, hasher, bayes.setWeightCol("weight").fit(table),
                          IndexToString(inputCol="prediction", outputCol=PREDICTED, labels=labels)])


def model_table(spark: SparkSession, sums: Sums, smoothing: float = SMOOTHING) -> DataFrame:
    """``(label, label_index, bucket, n_rows, term_count, log_prior, log_likelihood)``: a
    multinomial model with the counts behind it, one row for each class and bucket."""
    model = bayes_model(sums, smoothing)
    rows = [(label, float(i), j, sums[label].rows, int(sums[label].terms[j]), float(model.prior[i]), float(weight))
            for i, label in enumerate(model.labels if model else []) for j, weight in enumerate(model.weights[i])]
    return spark.createDataFrame(rows, "label string, label_index double, bucket int, n_rows long, "
                                       "term_count long, log_prior double, log_likelihood double")


def without_each(sums: dict[object, Sums]) -> dict[object, Sums]:
    """For each group, the sums of all other groups."""
    total: Sums = {}
    for group in sums.values():
        total = add(total, group)
    return {group: add(total, own, -1) for group, own in sums.items()}


def cross_validate(rows: DataFrame, fold_col: str, num_features: list[int], smoothing: list[float],
                   model_types: list[str]) -> DataFrame:
    """How often each choice of settings is right on mail that its model hasn't seen.

    ``rows`` has ``tokens``, ``label`` and a fold; it is read twice for each
    number of features, so it should be stored. Each fold is classified by models
    of all others, which are the sums of all mail less the fold's own. One row
    for each combination: ``(num_features, smoothing, model_type, n_rows, n_correct)``.
    """
    out = None
    for n in num_features:
        features = hashed(rows, n)
        choices = [(s, m) for s in smoothing for m in model_types]
        models = {fold: [bayes_model(rest, *choice) for choice in choices]
                  for fold, rest in without_each(sums_by_group(features, n, fold_col)).items()}
        found = score_by_group(features, models, fold_col, ["label"], best_class, "string")
        counts = found.agg(F.count("*").alias("n_rows"), F.array(*[
            F.count_if(F.get("found", F.lit(i)) == F.col("label")) for i in range(len(choices))]).alias("right"))
        settings = F.array(*[F.struct(F.lit(n).alias("num_features"), F.lit(float(s)).alias("smoothing"),
                                      F.lit(m).alias("model_type")) for s, m in choices])
        table = counts.select("n_rows", F.posexplode(settings).alias("at", "setting"), "right").select(
            "setting.*", "n_rows", F.get("right", F.col("at")).alias("n_correct"))
        out = table if out is None else out.unionByName(table)
    return out
