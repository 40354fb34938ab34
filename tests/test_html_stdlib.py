"""HTML to text against the standard library's HTML parser on sample pages
and HTML mail bodies (folder from TEST_DATA_DIR)."""

import os
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from textsieve.functions.text import html_to_text


class _VisibleText(HTMLParser):
    """Text nodes outside script and style, references decoded once."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts, self.hidden = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.hidden += 1

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.hidden:
            self.hidden -= 1

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)


def _stdlib_text(markup):
    parser = _VisibleText()
    parser.feed(markup)
    parser.close()
    return "".join(parser.parts)


@pytest.mark.parametrize("table,key,col", [("pages", "page_id", "html"),
                                           ("inbound_mail", "delivery_id", "body")])
def test_matches_html_parser(spark, data_root, table, key, col):
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", f"{table}.parquet"))
    if table == "inbound_mail":
        df = df.filter(F.col("content_type") == "text/html")
    rows = df.filter(F.col(col).isNotNull()).select(key, col, html_to_text(col).alias("t")).collect()
    assert rows
    bad = [r[key] for r in rows if _stdlib_text(r[col]) != r.t]
    assert bad == []
