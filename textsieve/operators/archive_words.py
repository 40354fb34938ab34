"""Words typical of a single archive rather than of its class.

Such words, for example correspondents' names, tell a classifier which archive a
mail came from and not what it is. Clean-up deletes them if they are listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Occurrences that the prior counts for, spread over the words as the class uses them.
PRIOR = 1000
# The sizes of archives are broadcast only up to this many archives.
MAX_BROADCAST_ARCHIVES = 100_000


def archive_words(mail: DataFrame) -> DataFrame:
    """``(label, archive_path, token, n_archive, n_others, z)``: how typical each word is of its archive.

    ``mail`` has ``label``, ``archive_path`` and ``tokens``. Each archive is
    compared with the other archives of its label: ``z`` is the difference of the
    word's log-odds, with a Dirichlet prior, in standard deviations. So a rare
    word needs more than chance to stand out. An archive alone in its label gives
    no rows.
    """
    counts = mail.select("label", "archive_path", F.explode("tokens").alias("token")).groupBy(
        "label", "archive_path", "token").agg(F.count("*").alias("n_archive")).withColumn(
        "n_label", F.sum("n_archive").over(Window.partitionBy("label", "token"))).checkpoint()
    sizes = counts.groupBy("label", "archive_path").agg(F.sum("n_archive").alias("a"))
    labels = sizes.groupBy("label").agg(F.sum("a").alias("total"))
    totals = sizes.join(labels, "label").where("total > a").checkpoint()
    if totals.count() <= MAX_BROADCAST_ARCHIVES:  # so that the words stay where they are
        totals = F.broadcast(totals)

    n, others = F.col("n_archive"), F.col("n_label") - F.col("n_archive")
    prior = PRIOR * F.col("n_label") / F.col("total")

    def log_odds(count, size):
        return F.log((count + prior) / (size + PRIOR - count - prior))

    z = (log_odds(n, F.col("a")) - log_odds(others, F.col("total") - F.col("a"))) / F.sqrt(1 / (n + prior) + 1 / (others + prior))
    only_word = F.col("n_label") == F.col("total")
    return counts.where("token IS NOT NULL").join(totals, ["label", "archive_path"]).select(
        "label", "archive_path", "token", "n_archive", others.alias("n_others"),
        F.when(only_word, 0.0).otherwise(z).alias("z"))


def word_list(words: DataFrame, min_z: float, list_name: str = "known_nouns") -> DataFrame:
    """``(list_name, word)``: the words above ``min_z`` in any archive, as a list that normalisation takes."""
    return words.where(F.col("z") > min_z).select(F.lit(list_name).alias("list_name"), F.col("token").alias("word")).distinct()
