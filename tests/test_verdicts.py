"""Current verdict per delivery."""

from datetime import datetime

from textsieve.operators.verdicts import latest_verdicts


def test_latest_verdicts(spark):
    t = datetime
    rows = [
        (1, "spam", t(2026, 1, 1), "user"), (1, "not_spam", t(2026, 1, 2), "user"),
        (1, "not_spam", t(2026, 1, 2), "user"),                      # exact repeat
        (2, "spam", t(2026, 1, 3), "user"), (2, "promo", t(2026, 1, 3), "auto_rule"),  # conflict
        (3, "spam", t(2026, 1, 1), "user"), (3, None, t(2026, 1, 5), "admin"),          # withdrawn
        (4, "SPAM", t(2026, 1, 1), "user"), (4, "SPAM", t(2026, 1, 1), "admin"),        # agree
        (5, None, t(2026, 1, 1), "user"), (5, "spam", t(2026, 1, 1), "admin"),          # conflict
    ]
    df = spark.createDataFrame(rows, "delivery_id long, verdict string, decided_at timestamp, source string")
    got = {r.delivery_id: (r.verdict, r.decided_at, r.conflict, r.n_verdicts)
           for r in latest_verdicts(df).collect()}
    assert got == {
        1: ("not_spam", t(2026, 1, 2), False, 2),
        2: (None, t(2026, 1, 3), True, 2),
        3: (None, t(2026, 1, 5), False, 2),
        4: ("SPAM", t(2026, 1, 1), False, 2),
        5: (None, t(2026, 1, 1), True, 2),
    }
