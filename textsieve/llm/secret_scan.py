"""Finding secrets in texts by fixed forms and by how random a string looks.

Three fixed forms are searched first: values assigned to a telling name,
access key ids and long runs of hex digits. Other long strings are judged by
two first-order Markov models of their characters, one of random strings and
one of ordinary words and identifiers. A string whose log-likelihood ratio
favours the random model clearly is a finding too, and so is such a part of a
longer string, for instance a token at the end of a path.

Training counts character pairs over labelled strings with one aggregation;
the model is a table of at most 29 x 29 numbers. Scanning is a column
expression: no shuffle, and no row leaves the scan's stage.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm.columns import BLANK_RUN, let
from textsieve.session import read_table

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"(?<![0-9a-f])[0-9a-f]{24,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
# Order of the kinds among findings that start at the same place.
KINDS = ("assign", "access", "hex", "random")

# Symbols of the character models: each lower-case letter, then one symbol for
# all capitals, one for all digits and one for everything else.
LOWER = "abcdefghijklmnopqrstuvwxyz"
ALPHABET = LOWER + "A0_"
_SPAN = "array<struct<start:bigint,kind:int,end:bigint>>"
# The shortest string or part of one that is judged by the models.
SHORTEST = 20
# Character pairs that the model of random strings starts from.
DRAWS = 1000


@dataclass(frozen=True)
class RandomStringModel:
    """Log-likelihood ratios (random over ordinary) of adjacent symbol pairs."""

    ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Mean log-likelihood ratio per character pair of ``token``."""
        def total(codes: Column) -> Column:
            pairs = F.sequence(F.lit(0), F.size(codes) - 2)
            return F.aggregate(pairs, F.lit(0.0), lambda a, i: a + self._ratio(codes, i)) / (F.size(codes) - 1)

        return F.when(F.length(token) < 2, 0.0).otherwise(let(_codes(token), total))

    def _ratio(self, codes: Column, i: Column) -> Column:
        """The ratio of the characters at ``i`` and ``i + 1``."""
        table = F.split(F.lit(",".join(f"{x:.4f}" for x in self.ratios)), ",").cast("array<double>")
        return F.get(table, F.get(codes, i) * len(ALPHABET) + F.get(codes, i + 1))

    def random_parts(self, token: Column, min_ratio: float, taken: Callable[[Column], Column]) -> Column:
        """Parts of ``token`` with a mean ratio above ``min_ratio``, as (start, end).

        Parts have at least ``SHORTEST`` characters, lie between signs or the
        token's ends and may have signs in them. Of all choices of parts that
        don't overlap, the one whose ratios exceed ``min_ratio`` by the largest
        sum is taken, found in one pass. Each part must exceed it by the logarithm
        of the token's length at least, as a long token has more parts that look
        random by chance. Characters at places where ``taken`` holds belong to no
        part.
        """
        spans = "array<struct<start:int,end:int>>"
        none, never, sign = F.array().cast(spans), F.lit(-1e9), len(ALPHABET) - 1
        # The best choice so far, and the best one whose last part is still open.
        start = F.struct(F.lit(0.0).alias("sum"), none.alias("parts"), never.alias("open_sum"),
                         F.lit(0).alias("open_start"), none.alias("open_parts"))

        def step(codes: Column, acc: Column, i: Column) -> Column:
            # Signs join words as well as random strings, so pairs with one speak for neither.
            beside_sign = (F.get(codes, i - 1) == sign) | (F.get(codes, i) == sign)
            ratio = F.when(beside_sign, 0.0).otherwise(self._ratio(codes, i - 1))
            goes_on = acc["open_sum"] + F.coalesce(ratio - min_ratio, F.lit(0.0))
            fresh = acc["sum"] - F.log(F.size(codes))
            begins = (F.coalesce(F.get(codes, i - 1), F.lit(sign)) == sign) & (F.get(codes, i) != sign) & (
                fresh >= goes_on)
            part = F.when(taken(i), F.struct(never.alias("sum"), i.alias("start"), none.alias("parts"))).when(
                begins, F.struct(fresh.alias("sum"), i.alias("start"), acc["parts"].alias("parts"))).otherwise(
                F.struct(goes_on.alias("sum"), acc["open_start"].alias("start"), acc["open_parts"].alias("parts")))

            def close(now: Column) -> Column:
                ends = (i + 1 - now["start"] >= SHORTEST) & (now["sum"] > acc["sum"]) & (
                    F.coalesce(F.get(codes, i + 1), F.lit(sign)) == sign)
                longer = F.concat(now["parts"], F.array(F.struct(now["start"].alias("start"), (i + 1).alias("end"))))
                return F.struct(
                    F.when(ends, now["sum"]).otherwise(acc["sum"]).alias("sum"),
                    F.when(ends, longer).otherwise(acc["parts"]).alias("parts"), now["sum"].alias("open_sum"),
                    now["start"].alias("open_start"), now["parts"].alias("open_parts"))

            return let(part, close)

        return let(_codes(token), lambda codes: F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), start, lambda acc, i: step(codes, acc, i), lambda acc: acc["parts"]))


def _symbols(token: Column) -> Column:
    """``token`` written in the models' alphabet."""
    token = F.regexp_replace(token, "[A-Z]", "A")
    return F.regexp_replace(F.regexp_replace(token, "[0-9]", "0"), "[^a-zA0]", "_")


def _codes(token: Column) -> Column:
    """The place in ``ALPHABET`` of each character of ``token``."""
    return F.transform(F.split(_symbols(token), ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)


def train_random_string_model(samples: DataFrame, token_col: str = "token",
                              secret_col: str = "is_secret") -> RandomStringModel:
    """Fit both character models on labelled strings.

    Strings of one character, null strings and null labels are ignored. Both
    models start from pseudo-counts: the random one from draws of letters and
    digits with equal chances, the ordinary one from one count for each pair.
    Labelled secrets weigh no more than those draws, however many there are, as
    most can be of one form, such as hex digits.
    """
    symbols = _symbols(F.col(token_col))
    pairs = samples.where(F.col(secret_col).isNotNull() & (F.length(token_col) > 1)).select(
        F.col(secret_col).alias("secret"), F.explode(F.transform(
            F.sequence(F.lit(1), F.length(token_col) - 1), lambda i: F.substr(symbols, i, F.lit(2)))).alias("pair"))
    counts = {(r.secret, r.pair): r.n for r in  # at most 2 x 29 x 29 rows
              pairs.groupBy("secret", "pair").agg(F.count("*").alias("n")).collect()}
    share = {c: 1 / 63 for c in LOWER} | {"A": 26 / 63, "0": 10 / 63, "_": 1 / 63}

    weight = min(1.0, DRAWS / max(1, sum(n for (secret, _), n in counts.items() if secret)))

    def logs(secret: bool) -> list[float]:
        out = []
        for a in ALPHABET:
            row = [weight * counts.get((True, a + b), 0) + DRAWS * share[a] * share[b] if secret
                   else counts.get((False, a + b), 0) + 1 for b in ALPHABET]
            out += [math.log(x / sum(row)) for x in row]
        return out

    return RandomStringModel(tuple(r - o for r, o in zip(logs(True), logs(False), strict=True)))


def _places(text: Column, pattern: str, kind: str, least: int = 0) -> Column:
    """Spans of the matches of ``pattern``, from the texts between and in them.

    ``least`` is the length that the pattern's second group must have.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if least else found
    gaps = F.split(text, pattern, -1)
    parts = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("hit"), value.alias("value")),
                        lambda x: F.struct(F.length(x["gap"]).cast("long").alias("gap"),
                                           F.length(x["hit"]).cast("long").alias("hit"),
                                           (F.length(x["value"]) >= least).alias("good")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + x["gap"]
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        (begin + x["hit"]).alias("end"))
        return F.struct((begin + F.coalesce(x["hit"], F.lit(0))).alias("at"), F.when(
            x["good"], F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(parts, start, step, lambda acc: acc["spans"])


def fixed_form_spans(text: Column) -> Column:
    """Spans of the three fixed forms, each form leftmost and non-overlapping."""
    none = F.array().cast(_SPAN)
    small = F.lower(text)
    named = small.contains("passw") | small.contains("secret") | small.contains("token") \
        | small.contains("apikey") | small.contains("api_key")
    return F.concat(
        F.when(named, _places(text, ASSIGNED, "assign", least=6)).otherwise(none),
        F.when(text.contains("AKIA"), _places(text, ACCESS_KEY, "access")).otherwise(none),
        F.when(text.rlike("[0-9a-f]{24}"), _places(text, HEX_RUN, "hex")).otherwise(none))


def scan_secrets(docs: DataFrame, model: RandomStringModel, text_col: str = "text",
                 min_ratio: float = 0.5) -> DataFrame:
    """Add ``secrets``: an array of (start, kind, end) sorted by start and kind.

    Positions count code points, the end is exclusive and ``kind`` indexes
    ``KINDS``. A candidate of at least 20 characters is reported as random when
    its mean log-likelihood ratio exceeds ``min_ratio`` and it overlaps no
    fixed form; of other candidates, the parts for which both hold are. A null or empty text has no findings; rows are never dropped
    or merged.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def random_spans(fixed: Column) -> Column:
        places = F.when(text.rlike(CANDIDATE), _places(text, CANDIDATE, "random")).otherwise(
            F.array().cast(_SPAN))

        def judge(s: Column) -> Column:
            token = F.substr(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
            overlapping = F.filter(fixed, lambda f: (f["start"] < s["end"]) & (f["end"] > s["start"]))

            def parts(known: Column) -> Column:
                found = model.random_parts(token, min_ratio, lambda i: F.exists(
                    known, lambda f: (f["start"] <= s["start"] + i) & (s["start"] + i < f["end"])))
                return F.transform(found, lambda p: F.struct(
                    (s["start"] + p["start"]).alias("start"), s["kind"].alias("kind"),
                    (s["start"] + p["end"]).alias("end")))

            return let(overlapping, lambda known: F.when(
                (F.size(known) == 0) & (model.score(token) > min_ratio), F.array(s)).otherwise(parts(known)))

        return F.flatten(F.transform(places, judge))

    return docs.withColumn("secrets", let(
        fixed_form_spans(text), lambda fixed: F.sort_array(F.concat(fixed, random_spans(fixed)))))


def redact(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every finding in ``secrets`` by ``mask``; overlapping ones by a single mask."""
    text = F.col(text_col)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        size = F.greatest(s["start"] - acc["at"], F.lit(0)).cast("int")
        kept = F.concat(F.substr(text, (acc["at"] + 1).cast("int"), size), F.lit(mask))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(
            s["start"] < acc["at"], acc["parts"]).otherwise(
                F.concat(acc["parts"], F.array(kept))).alias("parts"))

    def finish(acc: Column) -> Column:
        return F.concat(F.array_join(acc["parts"], ""), F.substr(
            text, (acc["at"] + 1).cast("int"), F.length(text)))

    return docs.withColumn(text_col, F.when(F.size("secrets") > 0, F.aggregate(
        "secrets", start, step, finish)).otherwise(text))


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Training strings from the texts: values in a fixed form and ordinary words.

    Values of access keys and hex runs are secrets; words of 12 letters or
    more, joined by capitals, underscores or hyphens at most, are ordinary.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    secret = F.concat(F.regexp_extract_all(text, F.lit(HEX_RUN), F.lit(0)),
                      F.regexp_extract_all(text, F.lit(ACCESS_KEY), F.lit(0)))
    plain = F.filter(F.split(text, BLANK_RUN), lambda w: (F.length(w) >= 12) & w.rlike("^[A-Za-z_-]+$"))
    both = F.concat(
        F.transform(secret, lambda t: F.struct(t.alias("token"), F.lit(True).alias("is_secret"))),
        F.transform(plain, lambda t: F.struct(t.alias("token"), F.lit(False).alias("is_secret"))))
    return docs.select(F.inline(both))


def render(spans: Column) -> Column:
    """Findings as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings in every document, with a digest of those in a fixed form."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, train_random_string_model(labelled_strings(docs)))

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(render(fixed).cast("binary"), 256).alias("base_sha256"), render(F.col("secrets")).alias("spans"))
