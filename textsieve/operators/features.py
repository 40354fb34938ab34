"""Split, label index, tokens and hashed term frequencies as relational jobs.

The classifier's features are kept in relational form here, one row per
``(id, bucket)``; ``operators.model`` builds the same features as vectors
inside an MLlib pipeline.  Both use the same tokeniser and hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.functions.hashing import term_frequency_rows
from textsieve.functions.text import tokens_drop_empty, tokens_keep_empty

TRAIN, TEST = "train", "test"


def split_number(key: Column | str, seed: int = 42) -> Column:
    """The whole number that decides a row's split or fold: the first 8 hex
    digits of md5("<seed>:<key>")."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_is_train(key: Column | str, train: float = 0.7, seed: int = 42) -> Column:
    """True for training rows: :func:`split_number` modulo 100, below ``100 * train``.

    Depends only on the key, so the split is the same for any partitioning,
    row order or rerun, and can be pushed below any other work.
    """
    return split_number(key, seed) % 100 < F.lit(int(round(train * 100)))


def split_corpus(df: DataFrame, key: str | None, train: float = 0.7, seed: int = 42,
                 out_col: str = "split") -> DataFrame:
    """Add ``out_col``: 'train' or 'test', by a hash of ``key``.

    Without a key the split falls back to a seeded ``rand``, which is
    repeatable only for the same input partitioning.
    """
    if key is None:
        is_train = F.rand(seed) < F.lit(train)
    else:
        is_train = split_is_train(key, train, seed)
    return df.withColumn(out_col, F.when(is_train, F.lit(TRAIN)).otherwise(F.lit(TEST)))


def train_rows(df: DataFrame, key: Column | str, label_col: str = "label",
               train: float = 0.7, seed: int = 42) -> DataFrame:
    """Training rows with a non-null label."""
    return df.filter(split_is_train(key, train, seed) & F.col(label_col).isNotNull())


def test_rows(df: DataFrame, key: Column | str, label_col: str = "label",
              train: float = 0.7, seed: int = 42) -> DataFrame:
    """Held-out rows with a non-null label."""
    return df.filter(~split_is_train(key, train, seed) & F.col(label_col).isNotNull())


def index_labels(train_df: DataFrame, label_col: str = "label") -> DataFrame:
    """``(label, n_train, label_index)``: labels numbered 0.0, 1.0, ... by
    falling count, ties by label.  The same order as ``StringIndexer``.

    The window runs over one row per class, after the aggregation.
    """
    counts = (train_df.filter(F.col(label_col).isNotNull())
              .groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n_train")))
    order = Window.orderBy(F.col("n_train").desc(), F.col("label").asc())
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("double"))


def tokenize(df: DataFrame, text_col: str, drop_empty: bool = False,
             out_col: str = "tokens") -> DataFrame:
    """Add ``out_col``, the lower-cased tokens of ``text_col``: split at every
    single white-space character (empty tokens kept, as the classifier's
    tokenizer does) or, with ``drop_empty``, at runs with empty tokens
    dropped."""
    tokens = tokens_drop_empty(text_col) if drop_empty else tokens_keep_empty(text_col)
    return df.withColumn(out_col, tokens)


def token_rows(df: DataFrame, id_col: str, text_col: str, keep_empty: bool = True,
               position_col: str = "position", token_col: str = "token") -> DataFrame:
    """One row per token: ``(id, position, token)``.

    ``keep_empty`` follows the classifier's tokenizer (every single
    white-space character separates, empty tokens count); otherwise tokens are
    split at white-space runs and empty ones dropped.
    """
    tokens = tokens_keep_empty(text_col) if keep_empty else tokens_drop_empty(text_col)
    return df.select(F.col(id_col), F.posexplode(tokens).alias(position_col, token_col))


def hashed_term_frequencies(df: DataFrame, id_col: str, text_col: str,
                            num_features: int = 1500) -> DataFrame:
    """``(id, bucket, tf)``: each row's token counts in ``num_features`` hash
    buckets, colliding tokens added.  Rows without tokens give no row.

    Tokens are counted within each row by the model's own ``HashingTF``, so
    nothing is shuffled.
    """
    toks = df.select(F.col(id_col), tokens_keep_empty(text_col).alias("__tokens"))
    return term_frequency_rows(toks, id_col, "__tokens", num_features)


def tf_idf_weights(tf: DataFrame, id_col: str, n_docs: Column | int) -> DataFrame:
    """Add ``weight = tf * ln((N + 1) / (df + 1))`` to ``(id, bucket, tf)`` rows.

    ``df`` is the number of ids holding the bucket, counted here with one
    aggregation over at most ``num_features`` groups; the result is joined
    back by broadcast, since it has one row per bucket.  ``(id, bucket)``
    rows are unique, so a row count is the document count.
    """
    doc_freq = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return (tf.join(F.broadcast(doc_freq), "bucket")
            .withColumn("weight", F.col("tf") * F.log((n + F.lit(1.0)) / (F.col("doc_freq") + F.lit(1.0))))
            .drop("doc_freq"))
