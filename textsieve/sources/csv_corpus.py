"""The labelled CSV corpus: headerless ``(label, text)`` records.

Fields are separated by commas.  A field that starts with a double quote is
quoted: it ends at the next quote that is not doubled, doubled quotes inside
stand for one, and commas and line breaks inside are data.  A backslash is
ordinary data.  Writer and reader both use ``escape='"'`` so that what is
written reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "label STRING, text STRING"

# An empty unquoted field reads as null and a quoted empty one ('""') as ''.
# The reader's null marker must therefore differ from the empty value; it is
# a string no CSV field can hold by accident.
_NULL_MARKER = "\uffff\u0000null"
_READ_OPTIONS = {
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    # Fixed, not detected: a carriage return inside a quoted field must not be
    # taken for the record separator.
    "lineSep": "\n",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Fields after the second are ignored, however many a broken record has.
    "maxColumns": "1000000",
}
_WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")


def write_corpus_csv(df: DataFrame, path: str, mode: str, label_col: str = "label",
                     text_col: str = "text", partition_by: str | None = None) -> None:
    """Write ``(label, text)`` as a folder of headerless CSV files.

    ``mode`` must be given: 'append' adds every row again, 'overwrite'
    replaces the folder.  A field is quoted only when it holds a comma, a
    double quote or a line break; inner quotes are doubled; spaces at the
    ends are kept.  No row order is promised.  With ``partition_by`` the
    files go to one sub-folder per value of that column.
    """
    if mode not in ("append", "overwrite", "error", "errorifexists", "ignore"):
        raise ValueError(f"unknown write mode {mode!r}")
    cols = [F.col(label_col).alias("label"), F.col(text_col).alias("text")]
    writer = df.select(*cols, *([partition_by] if partition_by else [])).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.options(**_WRITE_OPTIONS).csv(path)


def read_corpus_csv(spark: SparkSession, path: str, mode: str = "PERMISSIVE",
                    multi_line: bool = True) -> DataFrame:
    """Read a CSV corpus with the declared two-string schema (never inferred).

    PERMISSIVE pads short records with null and ignores extra fields;
    DROPMALFORMED drops records without exactly two fields; FAILFAST raises.
    Quoted fields may hold line breaks, so records may span lines and a file
    is read by one task; for a corpus of one-line texts, ``multi_line=False``
    lets tasks share a file.
    """
    if mode.upper() not in MODES:
        raise ValueError(f"unknown read mode {mode!r}")
    return (spark.read.schema(SCHEMA).options(**_READ_OPTIONS)
            .option("mode", mode.upper()).option("multiLine", str(multi_line).lower()).csv(path))


def parse_csv_record(line: Column) -> Column:
    """Parse one CSV record string into ``struct<label, text>`` (permissive)."""
    return F.from_csv(line, SCHEMA, {**_READ_OPTIONS, "mode": "PERMISSIVE"})


def csv_field_count(line: Column) -> Column:
    """Number of fields in one CSV record, by the same rules as the reader.

    Quoted fields (running to the end of the record when never closed) are
    collapsed first, so only separating commas remain to be counted.
    """
    collapsed = F.regexp_replace(line, F.lit(r'(?:\A|(?<=,))"(?:[^"]|"")*+(?:"|\z)'), F.lit("Q"))
    return (F.length(collapsed) - F.length(F.replace(collapsed, F.lit(","), F.lit(""))) + 1).cast("int")


def is_blank(line: Column) -> Column:
    """Blank records (empty or only spaces and control characters) hold no row."""
    return F.regexp_replace(line, r"[\x00-\x20]", "") == ""


def parse_corpus_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_no",),
                       drop_malformed: bool = False) -> DataFrame:
    """``(keep..., label, text)`` for each non-blank record in ``line_col``.

    With ``drop_malformed`` only records of exactly two fields give a row.
    """
    line = F.col(line_col)
    rows = lines.filter(~is_blank(line))
    if drop_malformed:
        rows = rows.filter(csv_field_count(line) == 2)
    parsed = rows.select(*keep, parse_csv_record(line).alias("_r"))
    return parsed.select(*keep, F.col("_r.label").alias("label"), F.col("_r.text").alias("text"))


def malformed_lines(lines: DataFrame, line_col: str = "line",
                    keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Non-blank records whose field count is not 2, with ``n_fields``."""
    line = F.col(line_col)
    return (lines.filter(~is_blank(line))
            .select(*keep, line.alias("line"), csv_field_count(line).alias("n_fields"))
            .filter(F.col("n_fields") != 2))


def register_corpus(df: DataFrame, name: str, cache: bool = True) -> DataFrame:
    """Expose ``df`` to SQL as the temporary view ``name`` (cached when it
    will be read more than once); returns the view's DataFrame."""
    if cache:
        df = df.cache()
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
