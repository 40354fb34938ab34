"""The command-line runner."""

import os

from textsieve.__main__ import jobs, main


def test_job_listing(capsys):
    names = jobs()
    assert {"evaluation_report", "score_mail_stream", "normalize_corpus"} <= set(names)
    assert "word_lists" not in names and "run_first_delivery_scoring" not in names
    assert main(["--list"]) == 0
    assert "evaluation_report" in capsys.readouterr().out
