"""Feature hashing, split and relational term frequencies."""

from pyspark.sql import functions as F

from murmur3 import murmur3_plain

from textsieve.functions.hashing import with_token_bucket
from textsieve.operators import features as feat

KNOWN = {"": 372, "free": 573, "prize": 213, "win": 1398, "meeting": 20, "für": 172,
         "normalizedurl": 870}


def test_buckets_match_plain_hash(spark):
    tokens = list(KNOWN) + ["a", "ab", "abc", "abcd", "😀x", "ÿÿÿ", "日本語テキスト"]
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    got = {r.token: r.bucket for r in with_token_bucket(df, "token").collect()}
    for t in tokens:
        assert got[t] == murmur3_plain(t.encode("utf-8")) % 1500
    for t, b in KNOWN.items():
        assert got[t] == b


def test_term_frequencies_sum_to_token_counts(spark):
    rows = [(1, "win win free"), (2, ""), (3, " A  b "), (4, "x")]
    df = spark.createDataFrame(rows, "id long, t string")
    tf = feat.hashed_term_frequencies(df, "id", "t")
    sums = {r.id: r.s for r in tf.groupBy("id").agg(F.sum("tf").alias("s")).collect()}
    assert sums == {1: 3.0, 2: 1.0, 3: 4.0, 4: 1.0}
    win = tf.filter((F.col("id") == 1) & (F.col("bucket") == 1398)).first()
    assert win.tf == 2.0


def test_split_is_deterministic_and_complete(spark):
    import hashlib
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = {r.k: r.split for r in feat.split_corpus(df, "k").collect()}
    b = {r.k: r.split for r in feat.split_corpus(df.repartition(7), "k").collect()}
    assert a == b and len(a) == 2000
    for k in (0, 1, 17, 1999):
        digest = hashlib.md5(f"42:{k}".encode()).hexdigest()
        expected = "train" if int(digest[:8], 16) % 100 < 70 else "test"
        assert a[k] == expected
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.65 < share < 0.75


def test_index_labels_order(spark):
    rows = [("spam",), ("spam",), ("not_spam",), ("b",), ("a",)]
    df = spark.createDataFrame(rows, "label string")
    got = [(r.label, r.label_index) for r in feat.index_labels(df).orderBy("label_index").collect()]
    assert got == [("spam", 0.0), ("a", 1.0), ("b", 2.0), ("not_spam", 3.0)]


def test_tf_idf_weight(spark):
    import math
    tf = spark.createDataFrame([(1, 5, 2.0), (2, 5, 1.0), (2, 7, 1.0)], "id long, bucket int, tf double")
    got = {(r.id, r.bucket): r.weight for r in feat.tf_idf_weights(tf, "id", 3).collect()}
    assert math.isclose(got[(1, 5)], 2.0 * math.log(4 / 3))
    assert math.isclose(got[(2, 7)], math.log(4 / 2))


def test_tokenize_column(spark):
    df = spark.createDataFrame([(" A  b ",)], "t string")
    assert feat.tokenize(df, "t").first().tokens == ["", "a", "", "b"]
    assert feat.tokenize(df, "t", drop_empty=True).first().tokens == ["a", "b"]
