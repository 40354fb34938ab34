"""Keeping a Naive Bayes classifier current as verdicts on mail arrive.

The classifier is kept as its sums (``operators.class_sums``). A batch of
verdicts changes the sums only by the mail whose current verdict it changes: the
mail leaves its old class and joins its new one. The mail that the classifier
was first trained on is never read again.

Each batch writes a version of its own, made from the version before it, and
replaces what a stopped attempt at the same batch has left. So a restart counts
no verdict twice.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.operators import class_sums as cs
from textsieve.operators.model import NUM_FEATURES
from textsieve.operators.verdicts import COLUMNS, current_verdicts, latest_verdicts

SUMS = "label string, rows long, terms array<long>, mails array<long>"


def save_sums(spark: SparkSession, path: str, sums: cs.Sums) -> None:
    """Save the sums as a table with one row for each class, replacing a stopped attempt.

    A row without a label is always there, so that a version without classes can be found too.
    """
    rows = [(None, 0, [], [])] + [(label, s.rows, s.terms.tolist(), s.mails.tolist()) for label, s in sums.items()]
    spark.createDataFrame(rows, SUMS).coalesce(1).write.mode("overwrite").parquet(path)


def load_sums(spark: SparkSession, path: str) -> cs.Sums:
    return {r.label: cs.ClassSums(r.rows, np.array(r.terms), np.array(r.mails))
            for r in spark.read.schema(SUMS).parquet(path).where("label IS NOT NULL").collect()}


def latest_sums(spark: SparkSession, path: str) -> cs.Sums:
    """The sums after the last batch that was learned below ``path``."""
    versions = spark.read.schema(SUMS).parquet(f"{path}/sums/*").select(
        F.regexp_extract("_metadata.file_path", r"/sums/(-?\d+)/", 1).cast("long").alias("version"))
    return load_sums(spark, f"{path}/sums/{versions.agg(F.max('version')).first()[0]}")


def verdict_learner(path: str, mail: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that brings the sums below ``path`` up to date.

    ``path`` holds the first sums in ``sums/-1``. ``mail(ids)`` gives the text
    (delivery_id, text) of those of the deliveries ``ids`` that are known. A
    withdrawn or conflicting verdict takes the mail out of its class.
    """
    def learn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select(*COLUMNS).distinct().write.mode("overwrite").parquet(f"{path}/verdicts/{batch_id}")
        new = spark.read.parquet(f"{path}/verdicts/{batch_id}")
        touched = new.select("delivery_id").distinct()
        seen = new.limit(0)
        if batch_id:
            seen = spark.read.parquet(*[f"{path}/verdicts/{i}" for i in range(batch_id)]).join(
                touched, "delivery_id", "left_semi")

        def labels(rows: DataFrame, name: str) -> DataFrame:
            return current_verdicts(latest_verdicts(rows)).select("delivery_id", F.col("verdict").alias(name))

        changed = labels(seen, "old").join(labels(seen.unionByName(new), "new"), "delivery_id", "full").where(
            ~F.col("old").eqNullSafe(F.col("new"))).checkpoint()
        texts = changed.join(mail(changed.select("delivery_id")), "delivery_id")
        moves = texts.select("text", F.explode(F.array(
            F.struct(F.lit("left").alias("move"), F.col("old").alias("label")),
            F.struct(F.lit("joined").alias("move"), F.col("new").alias("label")))).alias("to")).select(
            "text", "to.move", "to.label").where("label IS NOT NULL")
        found = cs.sums_by_group(cs.hashed(cs.tokenized(moves), NUM_FEATURES), NUM_FEATURES, "move")
        sums = cs.add(load_sums(spark, f"{path}/sums/{batch_id - 1}"), found.get("joined", {}))
        save_sums(spark, f"{path}/sums/{batch_id}", cs.add(sums, found.get("left", {}), -1))

    return learn
