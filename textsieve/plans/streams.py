"""Streaming jobs over arriving mail, and the batch reports built on them.

Each job reads its table as a stream (in arrival order), runs with an
``availableNow`` trigger over what has arrived, and returns its sink.  The
checkpoint and sink live in the shared folder under a name tied to the
input, so running a job again resumes it: rows already processed are not
processed or written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

from textsieve.operators import class_sums as cs
from textsieve.operators import verdicts as V
from textsieve.operators.features import train_rows
from textsieve.operators.model import NUM_FEATURES, load_model, save_model
from textsieve.plans.common import labelled_mail, spam_model_path
from textsieve.plans.inbound import first_texts
from textsieve.session import input_tag, is_missing, read_table, table_path, work_path
from textsieve.streaming import jobs as S
from textsieve.streaming import learning, waves


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields])


SCORED_SCHEMA = _schema(("delivery_id", LongType()), ("account_id", LongType()),
                        ("received_at", TimestampType()), ("ingested_at", TimestampType()),
                        ("predicted_label", StringType()), ("probability", DoubleType()))
HOURLY_SCHEMA = _schema(("window_start", TimestampType()), ("window_end", TimestampType()),
                        ("predicted_label", StringType()), ("n", LongType()))
STREAM_SCORE_SCHEMA = _schema(("delivery_id", LongType()), ("ingested_at", TimestampType()),
                              ("predicted_label", StringType()), ("probability", DoubleType()))
NORMALIZED_SCHEMA = _schema(("delivery_id", LongType()), ("ingested_at", TimestampType()),
                            ("normalized_text", StringType()))
JOINED_SCHEMA = _schema(("delivery_id", LongType()), ("decided_at", TimestampType()),
                        ("verdict", StringType()), ("source", StringType()),
                        ("predicted_label", StringType()))
VERDICT_SCHEMA = _schema(("delivery_id", LongType()), ("verdict", StringType()),
                         ("decided_at", TimestampType()), ("conflict", BooleanType()),
                         ("n_verdicts", LongType()))


def _where(spark: SparkSession, data_dir: str, job: str, *tables: str) -> str:
    return work_path(spark, "streams", job,
                     input_tag(*[table_path(data_dir, t) for t in tables]))


def _inbound_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """All files that have arrived as one micro-batch: files come in no order of
    ``ingested_at``, and a watermark between them would drop the older rows."""
    path = table_path(data_dir, "inbound_mail")
    return S.read_stream(spark, path, spark.read.parquet(path).schema)


def _scoring_input(stream: DataFrame) -> DataFrame:
    return stream.withColumn("text", F.coalesce(F.col("body"), F.lit("")))


def score_mail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every arriving inbound row with the saved classifier (loaded
    once, at start) and append ``(delivery_id, ingested_at, predicted_label,
    probability)`` to the sink."""
    base = _where(spark, data_dir, "scored_mail", "inbound_mail", "labelled_mail")
    path = spam_model_path(spark, data_dir)
    rows = _scoring_input(_inbound_stream(spark, data_dir)).select(
        "delivery_id", "ingested_at", "text")
    scored = S.score_stream_from_path(rows, path).select(
        "delivery_id", "ingested_at", "predicted_label", "probability")
    S.run_to_end(S.start_append(scored, f"{base}/sink", f"{base}/checkpoint"))
    return spark.read.schema(STREAM_SCORE_SCHEMA).parquet(f"{base}/sink")


def run_first_delivery_scoring(spark: SparkSession, data_dir: str) -> str:
    """Score each delivery's first-ingested row once; returns the sink path."""
    base = _where(spark, data_dir, "first_deliveries", "inbound_mail", "labelled_mail")
    path = spam_model_path(spark, data_dir)
    stream = _inbound_stream(spark, data_dir).select(
        "delivery_id", "account_id", "received_at", "ingested_at", "body")
    model = load_model(path)

    def score(first: DataFrame) -> DataFrame:
        return S.score_stream(_scoring_input(first).drop("body"), model).select(*SCORED_SCHEMA.names)

    write = S.first_rows_writer(f"{base}/sink", "delivery_id", "ingested_at", score)
    S.run_to_end(S.start_batches(stream, write, f"{base}/checkpoint"))
    return f"{base}/sink"


def score_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(delivery_id, ingested_at, predicted_label, probability)``: each
    delivery scored once, from its earliest-ingested row."""
    sink = run_first_delivery_scoring(spark, data_dir)
    return S.written_rows(spark, sink, SCORED_SCHEMA).select(
        "delivery_id", "ingested_at", "predicted_label", "probability")


def hourly_class_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(window_start, window_end, predicted_label, n)``: scored deliveries
    per UTC hour of receipt, counted as they arrive (late rows up to 72
    hours are included) and kept current in a change log."""
    sink = run_first_delivery_scoring(spark, data_dir)
    base = _where(spark, data_dir, "hourly_counts", "inbound_mail", "labelled_mail")
    scored = S.read_stream(spark, f"{sink}/batch-*", SCORED_SCHEMA)
    counts = S.hourly_counts(scored)
    query = (counts.writeStream.outputMode("update")
             .option("checkpointLocation", f"{base}/checkpoint")
             .foreachBatch(S.changelog_writer(f"{base}/log"))
             .trigger(availableNow=True).start())
    S.run_to_end(query)
    return S.read_changelog(spark, f"{base}/log", ["window_start", "predicted_label"], HOURLY_SCHEMA)


def account_spam_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(account_id, n_deliveries, n_spam, spam_share)`` over scored deliveries."""
    scored = S.written_rows(spark, run_first_delivery_scoring(spark, data_dir), SCORED_SCHEMA)
    agg = scored.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_if(F.col("predicted_label") == "spam").alias("n_spam"))
    return agg.withColumn("spam_share", F.col("n_spam") / F.col("n_deliveries"))


def account_spam_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(account_id, first_at, last_at, n_spam)``: runs of spam per account with at most
    24 hours between neighbours, kept current as mail arrives.  Long or dense ones show
    accounts under attack."""
    sink = run_first_delivery_scoring(spark, data_dir)
    base = _where(spark, data_dir, "spam_waves", "inbound_mail", "labelled_mail")
    spam = S.read_stream(spark, f"{sink}/batch-*", SCORED_SCHEMA).where("predicted_label = 'spam'").select(
        "account_id", F.col("received_at").alias("at"))
    S.run_to_end(S.start_batches(spam, waves.wave_writer(base), f"{base}/checkpoint"))
    return waves.all_waves(spark, base).withColumnRenamed("n", "n_spam")


def latest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(delivery_id, verdict, decided_at, conflict, n_verdicts)``: the
    current verdict per delivery, upserted into the current-verdict table
    (new deliveries inserted, changed ones updated) and read back from it."""
    latest = V.latest_verdicts(read_table(spark, data_dir, "verdicts"))
    table = _where(spark, data_dir, "current_verdicts", "verdicts")
    current = S.read_changelog(spark, table, ["delivery_id"], VERDICT_SCHEMA)
    # Unchanged rows (null verdicts compare equal) are not written again.
    same = None
    for name in [f.name for f in VERDICT_SCHEMA.fields]:
        cond = latest[name].eqNullSafe(current[name])
        same = cond if same is None else same & cond
    changed = latest.join(current, same, "left_anti")
    version = _next_version(spark, table)
    S.changelog_writer(table)(changed, version)
    return S.read_changelog(spark, table, ["delivery_id"], VERDICT_SCHEMA)


def _next_version(spark: SparkSession, table: str) -> int:
    try:
        last = spark.read.parquet(table).agg(F.max("batch_id")).first()[0]
    except Exception as error:
        if not is_missing(error):
            raise
        return 0  # the table has no version yet
    return 0 if last is None else int(last) + 1


def inbound_verdict_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(actual_label, predicted_label, n)``: stream predictions against the
    users' current verdicts (withdrawn or conflicting ones left out)."""
    scored = S.written_rows(spark, run_first_delivery_scoring(spark, data_dir), SCORED_SCHEMA)
    current = V.current_verdicts(V.latest_verdicts(read_table(spark, data_dir, "verdicts")))
    pairs = scored.select("delivery_id", "predicted_label").join(
        current.select("delivery_id", F.col("verdict").alias("actual_label")), "delivery_id")
    return pairs.groupBy("actual_label", "predicted_label").agg(F.count(F.lit(1)).alias("n"))


def stream_verdict_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(delivery_id, decided_at, verdict, source, predicted_label)``: the
    verdict stream joined to first scored deliveries within 7 days of receipt."""
    sink = run_first_delivery_scoring(spark, data_dir)
    base = _where(spark, data_dir, "verdict_join", "inbound_mail", "labelled_mail", "verdicts")
    vpath = table_path(data_dir, "verdicts")
    verdicts = S.read_stream(spark, vpath, spark.read.parquet(vpath).schema)
    deliveries = S.read_stream(spark, f"{sink}/batch-*", SCORED_SCHEMA)
    joined = S.join_verdicts(verdicts, deliveries)
    S.run_to_end(S.start_append(joined, f"{base}/sink", f"{base}/checkpoint"))
    return spark.read.schema(JOINED_SCHEMA).parquet(f"{base}/sink")


def learn_from_verdict_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, label_index, bucket, n_rows, term_count, log_prior, log_likelihood)``: the
    spam classifier, kept current by verdicts as they arrive.

    It starts from the sums of the training mail, which is read only the first
    time. The updated classifier is saved and scores raw text.
    """
    base = _where(spark, data_dir, "verdict_learning", "labelled_mail", "inbound_mail", "verdicts")
    versions = f"{base}/sums"
    try:
        learning.load_sums(spark, f"{versions}/-1")
    except Exception as error:
        if not is_missing(error):
            raise
        train = train_rows(labelled_mail(spark, data_dir), "mail_id").select("label", "text", F.lit(0).alias("group"))
        features = cs.hashed(cs.tokenized(train), NUM_FEATURES)
        learning.save_sums(spark, f"{versions}/-1", cs.sums_by_group(features, NUM_FEATURES, "group").get(0, {}))
    path = table_path(data_dir, "verdicts")
    learn = learning.verdict_learner(base, lambda ids: first_texts(spark, data_dir, ids))
    S.run_to_end(S.start_batches(S.read_stream(spark, path, spark.read.parquet(path).schema), learn, f"{base}/checkpoint"))
    sums = learning.latest_sums(spark, base)
    if sums:
        save_model(cs.saveable_model(spark, sums), f"{base}/model")
    return cs.model_table(spark, sums)


def normalize_inbound_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(delivery_id, ingested_at, normalized_text)`` appended as mail arrives."""
    base = _where(spark, data_dir, "normalized_inbound", "inbound_mail")
    stream = _inbound_stream(spark, data_dir)
    out = S.normalize_stream(stream, "body").select("delivery_id", "ingested_at", "normalized_text")
    S.run_to_end(S.start_append(out, f"{base}/sink", f"{base}/checkpoint"))
    return spark.read.schema(NORMALIZED_SCHEMA).parquet(f"{base}/sink")


# SQL over ``verdicts`` stating the current verdict per delivery (DuckDB).
LATEST_VERDICTS_SQL = r"""
WITH d AS (SELECT DISTINCT delivery_id, verdict, decided_at, source FROM verdicts),
m AS (SELECT delivery_id, max(decided_at) AS latest, count(*) AS n FROM d GROUP BY delivery_id),
c AS (
    SELECT d.delivery_id, m.latest, m.n, count(DISTINCT d.verdict) AS nd,
           count(*) FILTER (WHERE d.verdict IS NULL) AS nn, count(*) AS k, min(d.verdict) AS v
    FROM d JOIN m ON d.delivery_id = m.delivery_id AND d.decided_at = m.latest
    GROUP BY d.delivery_id, m.latest, m.n)
SELECT delivery_id,
       CASE WHEN nd > 1 OR (nn > 0 AND nn < k) THEN NULL ELSE v END AS verdict,
       latest AS decided_at,
       (nd > 1 OR (nn > 0 AND nn < k)) AS conflict,
       n AS n_verdicts
FROM c
"""
