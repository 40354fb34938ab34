"""Waves of spam per account, batch by batch, against a recomputation over all events."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta

from textsieve.plans import streams
from textsieve.streaming import waves

T0 = datetime(2026, 1, 5)
DAY = timedelta(hours=24)


def _waves(events):
    found = []
    for account, at in sorted(events):
        if found and found[-1][0] == account and at - found[-1][2] <= DAY:
            found[-1][2:] = [at, found[-1][3] + 1]
        else:
            found.append([account, at, at, 1])
    return Counter(map(tuple, found))


def test_batches_equal_all_events(spark, scratch):
    rng = random.Random(1)
    hours = sorted(rng.uniform(0, 1500) for _ in range(200))
    # Made-up events up to 70 hours late, and two exactly a gap apart and just over.
    arriving = sorted(((h + rng.choice([0, 0, 0, rng.uniform(0, 70)]), rng.choice([1, 1, 2, 3]),
                        T0 + timedelta(seconds=int(h * 3600))) for h in hours))
    events = [(a, at) for _, a, at in arriving]
    first = [(7, T0), (7, T0 + DAY), (8, T0), (8, T0 + DAY + timedelta(microseconds=1))]
    write = waves.wave_writer(scratch)
    batches = [first, *[events[i:i + 40] for i in range(0, 200, 40)], []]
    for i, batch in enumerate(batches):
        table = spark.createDataFrame(batch, "account_id long, at timestamp")
        write(table, i)
        write(table, i)  # repeated after a stop
    assert Counter(map(tuple, waves.all_waves(spark, scratch).collect())) == _waves(first + events)
    assert spark.read.parquet(f"{scratch}/open-6").count() < 15


def test_waves_hold_each_spam_delivery(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    spam = Counter()
    for r in streams.account_spam_waves(spark, folder).collect():
        spam[r.account_id] += r.n_spam
    assert spam == Counter({r.account_id: r.n_spam for r in streams.account_spam_share(spark, folder).collect() if r.n_spam})
