"""End-to-end jobs on the sample tables (folder from TEST_DATA_DIR)."""

import os

import pytest
from pyspark.sql import functions as F

from textsieve.plans import classifier, corpus_stats, streams


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def test_document_quality_regression(spark, sf01, data_root):
    row = classifier.document_quality_classifier(spark, sf01).first()
    assert tuple(row) == (286, 113, 5, 13, 0, 95)
    row = classifier.document_quality_classifier(spark, os.path.join(data_root, "sf0.001")).first()
    assert tuple(row) == (66, 21, 0, 3, 0, 18)


def test_term_frequencies_sum_to_tokens(spark, sf01):
    tf = corpus_stats.hashed_term_frequencies(spark, sf01)
    toks = corpus_stats.tokenize_text(spark, sf01)
    a = tf.groupBy("mail_id").agg(F.sum("tf").alias("n"))
    b = toks.groupBy("mail_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_confusion_matrix_sums_to_test_rows(spark, sf01):
    cm = classifier.confusion_matrix(spark, sf01)
    n = cm.agg(F.sum("n")).first()[0]
    assert n == classifier.class_totals(spark, sf01).first().total


def test_dedup_stream_one_row_per_delivery(spark, sf01):
    out = streams.score_stream_dedup(spark, sf01)
    inbound_ids = spark.read.parquet(os.path.join(sf01, "inbound_mail.parquet")).select("delivery_id")
    assert out.count() == inbound_ids.distinct().count() == out.select("delivery_id").distinct().count()


def test_predictions_follow_the_model_table(spark, sf01):
    import math
    from pyspark.sql import Window
    params = classifier.train_spam_model(spark, sf01)
    preds = {r.mail_id: (r.predicted_label, r.probability)
             for r in classifier.predict_holdout(spark, sf01).collect()}
    tf = corpus_stats.hashed_term_frequencies(spark, sf01).filter(F.col("mail_id").isin(list(preds)))
    sums = (tf.join(params, "bucket")
            .groupBy("mail_id", "label", "label_index", "log_prior")
            .agg(F.sum(F.col("tf") * F.col("log_likelihood")).alias("s"))
            .withColumn("score", F.col("log_prior") + F.col("s")))
    best = Window.partitionBy("mail_id").orderBy(F.col("score").desc(), F.col("label_index"))
    norm = Window.partitionBy("mail_id")
    ranked = (sums.withColumn("r", F.row_number().over(best))
              .withColumn("p", F.exp(F.col("score") - F.max("score").over(norm)))
              .withColumn("p", F.col("p") / F.sum("p").over(norm))
              .filter(F.col("r") == 1).collect())
    assert len(ranked) == len(preds)
    for r in ranked:
        label, prob = preds[r.mail_id]
        assert r.label == label
        assert math.isclose(r.p, prob, rel_tol=1e-6, abs_tol=1e-9)


def _brute_force_inputs(spark, sf01):
    """Training labels, per-row buckets and tf, brute force in plain Python."""
    from collections import defaultdict

    from textsieve.operators.features import split_is_train
    mail = spark.read.parquet(os.path.join(sf01, "labelled_mail.parquet"))
    split = {r.mail_id: (r.label, r.train) for r in
             mail.select("mail_id", "label", split_is_train("mail_id").alias("train")).collect()}
    tf = defaultdict(dict)
    for r in corpus_stats.hashed_term_frequencies(spark, sf01).collect():
        tf[r.mail_id][r.bucket] = r.tf
    return split, tf


def _argmax(scores, order):
    best = max(scores.values())
    return next(c for c in order if scores[c] == best)


def test_bernoulli_predictions_brute_force(spark, sf01):
    import math
    from collections import Counter
    split, tf = _brute_force_inputs(spark, sf01)
    train = {m: lab for m, (lab, t) in split.items() if t and lab is not None}
    n_c = Counter(train.values())
    order = sorted(n_c, key=lambda c: (-n_c[c], c))
    N, K, lam = len(train), len(n_c), 1e-5
    b = {c: Counter() for c in n_c}
    for m, c in train.items():
        b[c].update(tf[m].keys())
    got = {r.mail_id: r.predicted_label
           for r in classifier.fit_bernoulli_naive_bayes(spark, sf01).collect()}
    for m, (lab, t) in split.items():
        if t or lab is None:
            continue
        scores = {}
        for c in order:
            s = math.log((n_c[c] + lam) / (N + K * lam))
            for j in range(1500):
                p = (b[c][j] + lam) / (n_c[c] + 2 * lam)
                s += math.log(p) if j in tf[m] else math.log(1 - p)
            scores[c] = s
        assert got[m] == _argmax(scores, order), m


def test_tfidf_predictions_brute_force(spark, sf01):
    import math
    from collections import Counter, defaultdict
    split, tf = _brute_force_inputs(spark, sf01)
    train = {m: lab for m, (lab, t) in split.items() if t and lab is not None}
    n_c = Counter(train.values())
    order = sorted(n_c, key=lambda c: (-n_c[c], c))
    N, K, V, lam = len(train), len(n_c), 1500, 1e-5
    df = Counter(j for m in train for j in tf[m])
    idf = {j: math.log((N + 1) / (df.get(j, 0) + 1)) for j in range(V)}
    T = {c: defaultdict(float) for c in n_c}
    for m, c in train.items():
        for j, x in tf[m].items():
            T[c][j] += x * idf[j]
    got = {r.mail_id: r.predicted_label
           for r in classifier.train_tfidf_naive_bayes(spark, sf01).collect()}
    for m, (lab, t) in split.items():
        if t or lab is None:
            continue
        scores = {}
        for c in order:
            total = sum(T[c].values())
            s = math.log((n_c[c] + lam) / (N + K * lam))
            for j, x in tf[m].items():
                s += x * idf[j] * math.log((T[c][j] + lam) / (total + V * lam))
            scores[c] = s
        assert got[m] == _argmax(scores, order), m


def test_logistic_beats_the_majority_class(spark, sf01):
    scored = classifier.train_logistic_classifier(spark, sf01)
    rows = scored.collect()
    accuracy = sum(r.label == r.predicted_label for r in rows) / len(rows)
    majority = max(sum(r.label == c for r in rows) for c in {r.label for r in rows}) / len(rows)
    assert accuracy > majority + 0.1
    assert all(0.0 <= r.probability <= 1.0 for r in rows)


def test_sketches_within_their_bounds(spark, sf01):
    import math
    from collections import defaultdict

    from textsieve.functions.normalize import normalize_column
    from textsieve.functions.text import tokens_drop_empty
    mail = spark.read.parquet(os.path.join(sf01, "labelled_mail.parquet"))
    rows = mail.select("label", tokens_drop_empty(normalize_column("email_text")).alias("t")).collect()
    lengths, vocab = defaultdict(list), defaultdict(set)
    for r in rows:
        vocab[r.label].update(r.t)
        if r.label is not None:
            lengths[r.label].append(len(r.t))
    for r in corpus_stats.vocabulary_size_estimate(spark, sf01).collect():
        exact = len(vocab[r.label])
        assert abs(r.approx_distinct_tokens - exact) <= 0.05 * exact
    for r in corpus_stats.text_length_quantiles(spark, sf01).collect():
        values = sorted(lengths[r.label])
        n = len(values)
        assert r.n_rows == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - rank) for k in ranks) <= 0.01 * n


def test_token_statistics_brute_force(spark, sf01):
    import math
    from collections import Counter, defaultdict

    from murmur3 import murmur3_plain
    from textsieve.functions.normalize import normalize_column
    from textsieve.functions.text import tokens_drop_empty, tokens_keep_empty
    mail = spark.read.parquet(os.path.join(sf01, "labelled_mail.parquet"))
    norm = normalize_column("email_text")
    rows = mail.select("mail_id", "label", tokens_drop_empty(norm).alias("d"),
                       tokens_keep_empty(norm).alias("k")).collect()
    # token_document_frequency
    doc, term = Counter(), Counter()
    for r in rows:
        term.update(r.d)
        doc.update(set(r.d))
    got = {r.token: (r.doc_count, r.term_count)
           for r in corpus_stats.token_document_frequency(spark, sf01).collect()}
    assert got == {t: (doc[t], term[t]) for t in term}
    # top_tokens_per_class
    per_label = defaultdict(Counter)
    for r in rows:
        if r.label is not None:
            per_label[r.label].update(r.d)
    expected = {(label, i + 1): (t, n) for label, c in per_label.items()
                for i, (t, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:20])}
    got = {(r.label, r.rank): (r.token, r.term_count)
           for r in corpus_stats.top_tokens_per_class(spark, sf01).collect()}
    assert got == expected
    # hash_bucket_collisions
    occ = Counter(t for r in rows for t in r.k)
    buckets = defaultdict(lambda: [0, 0])
    for t, n in occ.items():
        b = murmur3_plain(t.encode()) % 1500
        buckets[b][0] += 1
        buckets[b][1] += n
    got = {r.bucket: [r.n_tokens, r.term_count]
           for r in corpus_stats.hash_bucket_collisions(spark, sf01).collect()}
    assert got == dict(buckets)
    # tf_idf_weights
    tf = defaultdict(Counter)
    for r in rows:
        for t in r.k:
            tf[r.mail_id][murmur3_plain(t.encode()) % 1500] += 1
    dfreq = Counter(b for counts in tf.values() for b in counts)
    n_docs = len(rows)
    for r in corpus_stats.tf_idf_weights(spark, sf01).collect():
        x = tf[r.mail_id][r.bucket]
        assert r.tf == x
        assert math.isclose(r.weight, x * math.log((n_docs + 1) / (dfreq[r.bucket] + 1)),
                            rel_tol=1e-9, abs_tol=1e-12)


def test_stream_reports_follow_scored_deliveries(spark, sf01):
    from collections import Counter
    scored = {r.delivery_id: r.predicted_label for r in streams.score_stream_dedup(spark, sf01).collect()}
    inbound_rows = spark.read.parquet(os.path.join(sf01, "inbound_mail.parquet")).collect()
    account = {r.delivery_id: r.account_id for r in inbound_rows}
    n, spam = Counter(), Counter()
    for d, label in scored.items():
        n[account[d]] += 1
        spam[account[d]] += label == "spam"
    got = {r.account_id: (r.n_deliveries, r.n_spam, r.spam_share)
           for r in streams.account_spam_share(spark, sf01).collect()}
    assert got == {a: (n[a], spam[a], spam[a] / n[a]) for a in n}
    current = {r.delivery_id: r.verdict for r in streams.latest_verdicts(spark, sf01).collect()
               if r.verdict is not None and not r.conflict}
    pairs = Counter((current[d], label) for d, label in scored.items() if d in current)
    got = {(r.actual_label, r.predicted_label): r.n
           for r in streams.inbound_verdict_evaluation(spark, sf01).collect()}
    assert got == dict(pairs)


def test_verdict_table_upserts_only_changes(spark, sf01):
    from textsieve.session import input_tag, table_path, work_path
    first = sorted(map(tuple, streams.latest_verdicts(spark, sf01).collect()), key=repr)
    table = work_path(spark, "streams", "current_verdicts",
                      input_tag(table_path(sf01, "verdicts")))
    logged = spark.read.parquet(table).count()
    second = sorted(map(tuple, streams.latest_verdicts(spark, sf01).collect()), key=repr)
    assert first == second
    # Nothing changed, so nothing was written again.
    assert spark.read.parquet(table).count() == logged


def test_loaded_csv_is_a_sql_view(spark, sf01):
    from textsieve.plans import csv_jobs
    rows = csv_jobs.load_labelled_csv(spark, sf01).count()
    assert spark.sql(f"SELECT count(*) FROM {csv_jobs.CORPUS_VIEW}").first()[0] == rows
    lines = spark.read.parquet(os.path.join(sf01, "corpus_lines.parquet"))
    blank = lines.filter(F.regexp_replace("line", r"[\\x00-\\x20]", "") == "").count()
    assert rows == lines.count() - blank
