"""The normalisers re-stated with the ``regex`` module and applied in plain
Python, compared with the Spark jobs on the sample corpus."""

import os

import regex

from textsieve.functions.normalize import CSS_WORDS, HTML_WORDS, KNOWN_WORDS
from textsieve.plans import normalization

W = "[A-Za-z0-9_]"          # Java's ASCII \w
DOT = r"[^\n\r\x85\u2028\u2029]"  # Java's '.'


def _words(words, last_is_prefix):
    alts = [regex.escape(w) for w in words]
    if last_is_prefix:
        return r"\b(?:" + "|".join(alts[:-1]) + r")\b|\b" + alts[-1]
    return r"\b(?:" + "|".join(alts) + r")\b"


def _steps(css=None, html=None, known=None):
    def words(custom, default):
        if custom is None:
            return [(_words(default, True), "")]
        return [(_words(custom, False), "")] if custom else []
    return ([("lower", None),
             (r"(?:https?://)?www\." + W + r"+\.(?:de|com|co" + DOT + "uk)", " normalizedurl "),
             (r"(?<!" + W + ")(?:" + W + r"++[.-]++" + W + r"++|" + W + r"{2,}+)@" + DOT
              + r"*\.(?:com|de|uk|edu" + DOT + "au|au|co)", " normalizedemailaddress "),
             (r":[-oc]?\)|:[D\]3>]|=\]|8\)", " normalizedemoticon "),
             ("[$€£]", " normalizedcurrencysymbol "),
             (r"&(?:amp|cent|copy|euro|gt|lt|pound|reg|yen);", ""),
             ("[0-9]+", " normalizednumber "),
             (r"[!\"#%&'()*+,\-./:;<=>?\[\]_`{|}\t\n ]+", " rtrim")]
            + words(css, CSS_WORDS) + words(html, HTML_WORDS)
            + [(r"\b[A-Za-z0-9_']{1,2}\b", "")]
            + words(known, KNOWN_WORDS)
            + [(r"\ba{3,}\b", "")])


def _normalize(text, steps):
    out = text or ""
    for pattern, repl in steps:
        if repl is None:
            out = out.lower()
        elif repl == " rtrim":
            out = regex.sub(pattern, " ", out, flags=regex.V0).rstrip(" ")
        else:
            out = regex.sub(pattern, repl, out, flags=regex.V0)
    return out


def test_default_chain_matches(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    steps = _steps()
    rows = normalization.normalize_corpus(spark, folder).collect()
    bad = [r.mail_id for r in rows if _normalize(r.email_text, steps) != r.normalized_text]
    assert bad == []


def test_word_list_chain_matches(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lists = normalization.word_lists(spark, folder)

    def clean(name):
        return sorted({w.strip() for w in lists.get(name, []) if w.strip()},
                      key=lambda w: (-len(w), w))
    steps = _steps(clean("css_words"), clean("html_words"), clean("known_nouns"))
    texts = {r.mail_id: r.email_text for r in
             spark.read.parquet(os.path.join(folder, "labelled_mail.parquet")).collect()}
    rows = normalization.normalize_with_word_lists(spark, folder).collect()
    bad = [r.mail_id for r in rows if _normalize(texts[r.mail_id], steps) != r.normalized_text]
    assert bad == []
