"""Streaming de-duplication and restarts over arriving Parquet files."""

import os
from datetime import datetime, timedelta

from textsieve.streaming import jobs as S

# Deliveries below are made up for the tests.
T0 = datetime(2026, 1, 5, 8, 0, 0)


def _write(spark, folder, rows, name):
    df = spark.createDataFrame(rows, "delivery_id long, ingested_at timestamp, body string")
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def _files_stream(spark, folder):
    schema = "delivery_id long, ingested_at timestamp, body string"
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
            .parquet(os.path.join(folder, "*")))


def test_first_copy_wins_and_restart_repeats_nothing(spark, scratch):
    src = os.path.join(scratch, "in")
    h = timedelta(hours=1)
    # Batch 1: delivery 1 arrives twice (identical), 2 is re-sent later in the
    # same batch, 3 once.
    _write(spark, src, [(1, T0, "a"), (1, T0, "a"), (2, T0 + h, "first"), (2, T0 + 2 * h, "again"),
                        (3, T0 + 2 * h, "c")], "b1")
    _write(spark, src, [(3, T0 + 5 * h, "late copy"), (4, T0 + 6 * h, "d")], "b2")
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    q = S.start_batches(_files_stream(spark, src), S.first_rows_writer(sink, "delivery_id", "ingested_at"), ck)
    S.run_to_end(q)
    first = {r.delivery_id: r.body for r in spark.read.parquet(f"{sink}/batch-*").collect()}
    assert first == {1: "a", 2: "first", 3: "c", 4: "d"}
    # More mail arrives; the restarted query resumes from its checkpoint.
    _write(spark, src, [(4, T0 + 7 * h, "dup"), (5, T0 + 8 * h, "e"),
                        (1, T0 + 200 * h, "long after")], "b3")
    q = S.start_batches(_files_stream(spark, src), S.first_rows_writer(sink, "delivery_id", "ingested_at"), ck)
    S.run_to_end(q)
    rows = [(r.delivery_id, r.body) for r in spark.read.parquet(f"{sink}/batch-*").collect()]
    ids = [d for d, _ in rows]
    assert sorted(set(ids)) == [1, 2, 3, 4, 5]
    # Nothing repeated; delivery 1, re-sent after its 72 hours, may be again.
    assert sorted(ids) in ([1, 2, 3, 4, 5], [1, 1, 2, 3, 4, 5])


def test_stream_path_for_single_file():
    assert S.stream_path("/data/inbound_mail.parquet") == "/data/inbound_mail.parque[t]"


def test_hourly_counts_change_log_survives_restart(spark, scratch):
    from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType
    src = os.path.join(scratch, "scored")
    schema = "delivery_id long, received_at timestamp, predicted_label string"
    h = timedelta(hours=1)

    def write(rows, name):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, name))

    def run():
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
                  .parquet(os.path.join(src, "*")))
        q = (S.hourly_counts(stream).writeStream.outputMode("update")
             .option("checkpointLocation", os.path.join(scratch, "ck"))
             .foreachBatch(S.changelog_writer(os.path.join(scratch, "log")))
             .trigger(availableNow=True).start())
        S.run_to_end(q)
        out = StructType([StructField("window_start", TimestampType()),
                          StructField("window_end", TimestampType()),
                          StructField("predicted_label", StringType()),
                          StructField("n", LongType())])
        log = S.read_changelog(spark, os.path.join(scratch, "log"),
                               ["window_start", "predicted_label"], out)
        return {(r.window_start, r.predicted_label): r.n for r in log.collect()}

    write([(1, T0, "spam"), (2, T0 + h / 2, "spam"), (3, T0 + h, "not_spam")], "b1")
    write([(4, T0 + 3 * h, "spam")], "b2")
    assert run() == {(T0, "spam"): 2, (T0 + h, "not_spam"): 1, (T0 + 3 * h, "spam"): 1}
    # After a restart, a row 70 hours late still lands in its old window.
    write([(5, T0 + h / 4, "spam"), (6, T0 + 73 * h, "not_spam")], "b3")
    assert run() == {(T0, "spam"): 3, (T0 + h, "not_spam"): 1, (T0 + 3 * h, "spam"): 1,
                     (T0 + 73 * h, "not_spam"): 1}


def test_verdict_join_restart_repeats_no_pair(spark, scratch):
    h = timedelta(hours=1)
    scored = os.path.join(scratch, "scored")
    verdicts = os.path.join(scratch, "verdicts")
    d_schema = ("delivery_id long, account_id long, received_at timestamp, ingested_at timestamp, "
                "predicted_label string, probability double")
    v_schema = "delivery_id long, verdict string, decided_at timestamp, source string"
    spark.createDataFrame([(1, 7, T0, T0, "spam", 0.9), (2, 7, T0, T0 + h, "not_spam", 0.8)],
                          d_schema).coalesce(1).write.parquet(os.path.join(scored, "b1"))
    spark.createDataFrame([(1, "spam", T0 + h, "user"), (1, "spam", T0 + h, "user"),
                           (2, "spam", T0 + 200 * h, "user")],  # outside 7 days
                          v_schema).coalesce(1).write.parquet(os.path.join(verdicts, "b1"))

    def run():
        d = spark.readStream.schema(d_schema).parquet(os.path.join(scored, "*"))
        v = spark.readStream.schema(v_schema).parquet(os.path.join(verdicts, "*"))
        q = S.start_append(S.join_verdicts(v, d), os.path.join(scratch, "sink"),
                           os.path.join(scratch, "ck"))
        S.run_to_end(q)
        return sorted((r.delivery_id, r.verdict, r.decided_at, r.predicted_label)
                      for r in spark.read.parquet(os.path.join(scratch, "sink")).collect())

    assert run() == [(1, "spam", T0 + h, "spam")]
    spark.createDataFrame([(2, "not_spam", T0 + 2 * h, "admin")],
                          v_schema).coalesce(1).write.parquet(os.path.join(verdicts, "b2"))
    assert run() == [(1, "spam", T0 + h, "spam"), (2, "not_spam", T0 + 2 * h, "not_spam")]
