"""Feature hashing of tokens in relational form.

A token's bucket is the standard MurmurHash3 x86 32-bit hash of its UTF-8
bytes with seed 42, read as a signed integer, modulo the number of buckets
into 0..n-1: the hash of ``pyspark.ml.feature.HashingTF``.  The relational
jobs use that transformer itself, so their buckets are the model's buckets
by construction, and unpack the sparse vectors' indices and values.  Spark SQL's ``hash()`` is not used: it mixes the last one to three
bytes of a string differently.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def term_frequency_rows(df: DataFrame, id_col: str, tokens_col: str,
                        num_features: int = 1500) -> DataFrame:
    """``(id, bucket, tf)`` for each row's non-empty buckets.

    Counting happens inside each row (``HashingTF``), so this needs no
    shuffle: a row's buckets come from that row alone.
    """
    tf = HashingTF(inputCol=tokens_col, outputCol="__tf", numFeatures=num_features)
    sparse = tf.transform(df.select(id_col, tokens_col)).select(id_col, F.unwrap_udt("__tf").alias("v"))
    return sparse.select(id_col, F.inline(F.arrays_zip(
        F.col("v.indices").alias("bucket"), F.col("v.values").alias("tf"))))


def with_token_bucket(df: DataFrame, token_col: str, out_col: str = "bucket",
                      num_features: int = 1500) -> DataFrame:
    """Add ``out_col``, the int bucket of the string column ``token_col``."""
    tf = HashingTF(inputCol="__one", outputCol="__tf", numFeatures=num_features)
    one = df.withColumn("__one", F.array(F.col(token_col)))
    hashed = tf.transform(one)
    bucket = F.get(F.unwrap_udt("__tf")["indices"], F.lit(0))
    return hashed.withColumn(out_col, bucket).drop("__one", "__tf")
