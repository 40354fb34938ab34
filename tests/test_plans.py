"""Physical plans: text work and scoring stay in the scan's stage, in the JVM."""

from pyspark.sql import functions as F

from textsieve.functions.normalize import normalize_column
from textsieve.functions.text import visible_text
from textsieve.operators import evaluate as ev
from textsieve.operators import features as feat
from textsieve.operators import model as M


def _plan(df):
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _rows(spark, n=64):
    # Made-up texts, spread over several partitions like a large scan.
    return (spark.range(n, numPartitions=8)
            .select(F.col("id").alias("mail_id"),
                    F.when(F.col("id") % 2 == 0, F.lit("spam")).otherwise(F.lit("not_spam")).alias("label"),
                    F.concat(F.lit("<p>WIN $"), F.col("id").cast("string"),
                             F.lit(" at www.x.com :)</p>")).alias("text")))


def test_normalisation_and_html_do_not_shuffle_or_use_python(spark):
    df = _rows(spark).select("mail_id", normalize_column(visible_text("text")).alias("n"))
    plan = _plan(df)
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
    assert "*(" in plan  # inside whole-stage code generation


def test_term_frequencies_do_not_shuffle(spark):
    tf = feat.hashed_term_frequencies(_rows(spark), "mail_id", "text")
    assert "Exchange" not in _plan(tf)


def test_scoring_is_a_projection(spark):
    rows = _rows(spark)
    model = M.train_classifier(rows, "text", "label")
    scored = M.predict(model, rows.select("mail_id", "text"))
    plan = _plan(scored)
    assert "Exchange" not in plan and "Python" not in plan


def test_threshold_curve_scores_each_row_once(spark):
    rows = _rows(spark)
    scored = M.class_probability(M.train_classifier(rows, "text", "label"), rows, "spam")
    plan = _plan(ev.threshold_curve(scored, "p")).splitlines()
    assert any("UDF(" in line for line in plan)
    assert not any("UDF(" in line and "lambda" in line for line in plan)  # a lambda would run once for each threshold


def test_normalisation_has_no_lambda_functions(spark):
    """They are interpreted, and took most of the time."""
    assert "lambda" not in _plan(_rows(spark).select(normalize_column("text").alias("n")))


def test_confusion_matrix_scores_each_row_once(spark):
    rows = _rows(spark)
    model = M.train_classifier(rows, "text", "label")
    plan = _plan(ev.confusion_matrix(M.predict(model, rows), M.class_labels(model)))
    assert plan.count("normalizednumber") == 1
