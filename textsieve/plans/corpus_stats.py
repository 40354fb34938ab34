"""Corpus and feature analytics over ``labelled_mail``.

Token jobs explode the normalised text where it is read and aggregate with
map-side partial aggregation, so only partial counts are shuffled; a hot
token or a label holding most rows collapses to one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.functions.hashing import with_token_bucket
from textsieve.functions.normalize import normalize_column
from textsieve.functions.text import tokens_drop_empty, tokens_keep_empty
from textsieve.operators import features as feat
from textsieve.plans.common import labelled_mail
from textsieve.session import shared_dir

# Relative standard error of the distinct-token sketch (HyperLogLog++).
VOCABULARY_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Salt buckets for the first, partial top-k pass.
TOPK_SALT = 64
# Key sets up to this many rows are broadcast.
MAX_BROADCAST_KEYS = 1_000_000


def _normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    mail = labelled_mail(spark, data_dir)
    return mail.select("mail_id", "label", normalize_column("text").alias("normalized_text"))


def split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(mail_id, split)``: 'train' for about 70% of ids, by a hash of the id."""
    mail = labelled_mail(spark, data_dir).select("mail_id")
    return feat.split_corpus(mail, "mail_id")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, n_train, label_index)`` of the training rows."""
    train = feat.train_rows(labelled_mail(spark, data_dir).select("mail_id", "label"), "mail_id")
    return feat.index_labels(train).select("label", "n_train", "label_index")


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(mail_id, position, token)`` with the classifier's tokenizer."""
    return feat.token_rows(_normalized(spark, data_dir), "mail_id", "normalized_text",
                           keep_empty=True)


def tokenize_drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(mail_id, position, token)``, split at white-space runs, no empty tokens."""
    return feat.token_rows(_normalized(spark, data_dir), "mail_id", "normalized_text",
                           keep_empty=False)


def hashed_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(mail_id, bucket, tf)``: the classifier's 1,500 hashed features."""
    return feat.hashed_term_frequencies(_normalized(spark, data_dir), "mail_id", "normalized_text")


def tf_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(mail_id, bucket, tf, weight)`` with ``weight = tf ln((N+1)/(df+1))``."""
    shared_dir(spark)  # checkpoints need the shared folder
    norm = _normalized(spark, data_dir)
    n_docs = labelled_mail(spark, data_dir).count()
    # The term frequencies are read twice (document frequencies, then
    # weights); they are written once to the shared checkpoint folder so the
    # text is normalised and hashed only once.
    tf = feat.hashed_term_frequencies(norm, "mail_id", "normalized_text").checkpoint()
    return feat.tf_idf_weights(tf, "mail_id", n_docs).select("mail_id", "bucket", "tf", "weight")


def token_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(token, doc_count, term_count)`` for every non-empty token."""
    tokens = _normalized(spark, data_dir).select(tokens_drop_empty("normalized_text").alias("tokens"))

    def counted(found, doc: int, term: int):
        return F.transform(found, lambda t: F.struct(
            t.alias("token"), F.lit(doc).alias("doc"), F.lit(term).alias("term")))

    # Each occurrence counts as a term and each mail's distinct tokens as
    # documents, so both counts are added up before the one shuffle.
    rows = tokens.select(F.inline(F.concat(
        counted(F.col("tokens"), 0, 1), counted(F.array_distinct("tokens"), 1, 0))))
    return rows.groupBy("token").agg(F.sum("doc").alias("doc_count"), F.sum("term").alias("term_count"))


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(bucket, n_tokens, term_count)``: distinct tokens and occurrences per bucket.

    Tokens are counted first, so each distinct token is hashed once.
    """
    toks = _normalized(spark, data_dir).select(
        F.explode(tokens_keep_empty("normalized_text")).alias("token"))
    per_token = toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    hashed = with_token_bucket(per_token, "token", "bucket")
    return hashed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_tokens"),
                                        F.sum("n").cast("bigint").alias("term_count"))


def vocabulary_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, n_rows, approx_distinct_tokens)`` per label (null is a group).

    One pass: each row explodes to its tokens (or one null token when it has
    none); the row is counted at its first position.  A HyperLogLog++ sketch
    per label keeps memory fixed however large the vocabulary.
    """
    norm = _normalized(spark, data_dir)
    toks = norm.select("label", F.posexplode_outer(tokens_drop_empty("normalized_text"))
                       .alias("pos", "token"))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    return toks.groupBy("label").agg(
        F.count_if(first).alias("n_rows"),
        F.approx_count_distinct("token", VOCABULARY_RSD).cast("double").alias("approx_distinct_tokens"))


def top_tokens_per_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``(label, rank, token, term_count)``: the ``k`` most frequent tokens per label.

    Top-k runs in two passes: per label and salt bucket, then per label over
    at most ``TOPK_SALT * k`` candidates, so no task holds a label's whole
    vocabulary.
    """
    norm = _normalized(spark, data_dir).filter(F.col("label").isNotNull())
    toks = norm.select("label", F.explode(tokens_drop_empty("normalized_text")).alias("token"))
    counts = toks.groupBy("label", "token").agg(F.count(F.lit(1)).alias("term_count"))
    order = [F.col("term_count").desc(), F.col("token").asc()]
    salted = counts.withColumn("salt", F.pmod(F.xxhash64("token"), F.lit(TOPK_SALT)))
    local = (salted.withColumn("r", F.row_number().over(Window.partitionBy("label", "salt").orderBy(*order)))
             .filter(F.col("r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(*order)))
    return (ranked.filter(F.col("rank") <= k)
            .select("label", F.col("rank").cast("int").alias("rank"), "token",
                    F.col("term_count").cast("bigint").alias("term_count")))


def text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, n_rows, p25, p50, p75)`` of token counts per non-null label,
    from a quantile sketch whose rank error is at most ``n / 10,000``."""
    norm = _normalized(spark, data_dir).filter(F.col("label").isNotNull())
    lengths = norm.select("label", F.size(tokens_drop_empty("normalized_text")).alias("n_tokens"))
    q = F.percentile_approx("n_tokens", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = lengths.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
    return agg.select("label", "n_rows", *[F.col("q")[i].cast("bigint").alias(name)
                                           for i, name in enumerate(("p25", "p50", "p75"))])


def corpus_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, n_rows, n_empty_text, n_distinct_texts)`` per label as given.

    Distinct texts are counted by their SHA-256 digest, so the text itself
    is never shuffled.
    """
    mail = labelled_mail(spark, data_dir)
    return mail.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("text").isNull() | (F.col("text") == "")).alias("n_empty_text"),
        F.countDistinct(F.sha2(F.col("text"), 256)).alias("n_distinct_texts"))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(email_text, n_rows, labels)`` for texts carrying two or more labels.

    Rows are grouped by the text's SHA-256 digest, so only digests and labels
    are shuffled; texts are fetched back only for the conflicting digests.
    """
    mail = (labelled_mail(spark, data_dir)
            .filter(F.col("text").isNotNull() & (F.col("text") != ""))
            .withColumn("digest", F.sha2(F.col("text"), 256)))
    groups = (mail.groupBy("digest")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.array_sort(F.collect_set("label")).alias("labels"))
              .filter(F.size("labels") >= 2))
    # Conflicts are few; when their count is within the broadcast bound the
    # texts are picked out map-side, so a text repeated in a third of the
    # rows is never gathered in one task.
    n_conflicts = groups.count()
    keys = groups.select("digest")
    keys = F.broadcast(keys) if n_conflicts <= MAX_BROADCAST_KEYS else keys
    texts = mail.join(keys, "digest", "left_semi").dropDuplicates(["digest"])
    return (texts.join(groups, "digest")
            .select(F.col("text").alias("email_text"), "n_rows", "labels"))


# SQL over ``labelled_mail`` stating what some jobs return (DuckDB dialect).
SPLIT_CORPUS_SQL = r"""
SELECT mail_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(mail_id AS VARCHAR)), 1, 8))::UBIGINT % 100 < 70
            THEN 'train' ELSE 'test' END AS split
FROM labelled_mail
"""
INDEX_LABELS_SQL = r"""
WITH counts AS (
    SELECT label, count(*) AS n_train
    FROM labelled_mail
    WHERE label IS NOT NULL
      AND ('0x' || substr(md5('42:' || CAST(mail_id AS VARCHAR)), 1, 8))::UBIGINT % 100 < 70
    GROUP BY label)
SELECT label, n_train, (row_number() OVER (ORDER BY n_train DESC, label) - 1)::DOUBLE AS label_index
FROM counts
"""
CORPUS_CLASS_TOTALS_SQL = r"""
SELECT label, count(*) AS n_rows,
       count(*) FILTER (WHERE email_text IS NULL OR email_text = '') AS n_empty_text,
       count(DISTINCT email_text) AS n_distinct_texts
FROM labelled_mail
GROUP BY label
"""
LABEL_CONFLICTS_SQL = r"""
SELECT email_text, count(*) AS n_rows,
       list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))) AS labels
FROM labelled_mail
WHERE email_text IS NOT NULL AND email_text <> ''
GROUP BY email_text
HAVING count(DISTINCT label) >= 2
"""
