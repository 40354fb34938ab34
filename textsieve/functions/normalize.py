"""Text normalisers for the spam classifier.

Every built-in step is described once, as data (a Java regular expression and
its replacement), and both its ``Column`` form and its Spark SQL form are
derived from that description.  The SQL form lets the whole chain run as a
``SQLTransformer`` stage, so a saved model needs only stock Spark stages.

All steps are native ``regexp_replace``/``lower``/``rtrim`` expressions: they
run inside whole-stage code generation, never in Python, and never shuffle.
A null input gives null.

Word boundaries are written ``(?U:\\b)``: Unicode letters, marks, digits and
connector punctuation count as word characters, while ``\\w`` stays ASCII.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode word boundary, independent of the JDK's default for ``\b``.
B = r"(?U:\b)"

# Placeholders inserted with one space on each side.
URL_TOKEN = " normalizedurl "
EMAIL_TOKEN = " normalizedemailaddress "
EMOTICON_TOKEN = " normalizedemoticon "
CURRENCY_TOKEN = " normalizedcurrencysymbol "
NUMBER_TOKEN = " normalizednumber "

# Default word lists of the deletion steps.  The last word of each list is
# matched as a prefix (it has no closing word boundary).
CSS_WORDS = (
    "align alt auto background bgcolor border cellpadding cellspacing class clear clip color "
    "cursor display fff ffffff filter float font height helvetica helveticaneue important left "
    "lspace margin moz neue overflow padding position radius rspace sans serif serrif size "
    "spacing src text top vertical visibility webkit width"
).split()
HTML_WORDS = (
    "abbr applet aside basefont blank block blockquote canvas caption code colgroup datalist "
    "embed fieldset figcaption font footer frameset header href html http https iframe img "
    "input kbd keygen menu menuitem meta meter noframes noscript optgroup org output param "
    "ruby samp span style table tbody textarea tfoot thead www"
).split()
KNOWN_WORDS = ("john", "smith")

# Ten smileys: :-) :) :o) :c) :D :] :3 :> =] 8)
EMOTICON_PATTERN = r":[-oc]?\)|:[D\]3>]|=\]|8\)"
# URLs: optional scheme, www., one host label and a de, com or co.uk suffix
# (the dot in co.uk is any character).
URL_PATTERN = r"(?:https?://)?www\.\w+\.(?:de|com|co.uk)"
# E-mail addresses ending in a known suffix; ``.*`` runs to the last suffix
# on the line.  The bounded form keeps each match to address characters.
EMAIL_PATTERN = r"(?<!\w)(?:\w++[.-]++\w++|\w{2,}+)@.*\.(?:com|de|uk|edu.au|au|co)"
EMAIL_PATTERN_BOUNDED = r"(?<!\w)(?:\w++[.-]++\w++|\w{2,}+)@[\w.-]*\.(?:com|de|uk|edu.au|au|co)"
# What EMAIL_PATTERN matches, with the text before it on the line as group 1.  A
# line has one match at most, and its first ``name@`` decides whether: a suffix
# after a later one is after the first, too.  So no second one is tried, and
# lines with very many of them take linear time.
EMAIL_LINE_PATTERN = (r"(?m)^(?=[^@\n\r\u0085\u2028\u2029]*+@)(?>(.*?)(?<!\w)(?:\w++[.-]++\w++|\w{2,}+)@)"
                      r".*\.(?:com|de|uk|edu.au|au|co)")
CURRENCY_PATTERN = "[$€£]"
# Nine named character references, deleted without decoding.
ENTITY_PATTERN = r"&(?:amp|cent|copy|euro|gt|lt|pound|reg|yen);"
NUMBER_PATTERN = "[0-9]+"
# 27 punctuation marks, tab, line feed and space.
PUNCTUATION_PATTERN = "[!\"#%&'()*+,\\-./:;<=>?\\[\\]_`{|}\\t\\n ]+"
SHORT_WORD_PATTERN = B + "[A-Za-z0-9_']{1,2}" + B
ANOMALY_PATTERN = B + "a{3,}" + B


def word_list_pattern(words: Sequence[str], last_is_prefix: bool = False) -> str:
    """Alternation deleting whole ``words``; optionally the last one as a prefix.

    Caller-supplied words are quoted, so characters such as ``+ . ( )`` are
    literal.  Where two listed words could both match at one place, the
    longer one wins.
    """
    words = list(words)
    if not words:
        raise ValueError("empty word list")
    if last_is_prefix:
        head, last = words[:-1], words[-1]
        tail = B + _quote(last)
        return tail if not head else B + "(?:" + _alternation(head) + ")" + B + "|" + tail
    return B + "(?:" + _alternation(words) + ")" + B


_WORD = re.compile(r"\A\w+\Z", re.ASCII)


def _alternation(words: Sequence[str]) -> str:
    """Regex matching any of ``words``.

    Words made only of ASCII word characters are merged into a prefix tree
    (``al(?:ign|t)``), which the regex engine walks one character at a time
    instead of trying every word in turn; since such a word must end at a
    word boundary, at most one of them can match at a place, so the order
    does not change what is deleted.  Other words keep a plain alternation,
    longest first.
    """
    if all(_WORD.match(w) for w in words):
        return _prefix_tree(words)
    return "|".join(_quote(w) for w in sorted(set(words), key=lambda w: (-len(w), w)))


def _prefix_tree(words: Sequence[str]) -> str:
    root: dict = {}
    for word in words:
        node = root
        for ch in word:
            node = node.setdefault(ch, {})
        node[""] = {}

    def emit(node: dict) -> str:
        branches = [ch + emit(node[ch]) for ch in sorted(k for k in node if k)]
        if not branches:
            return ""
        ends_here = "" in node
        if len(branches) == 1 and not ends_here:
            return branches[0]
        group = "(?:" + "|".join(branches) + ")"
        return group + "?" if ends_here else group

    return emit(root)


def _quote(word: str) -> str:
    if _WORD.match(word):
        return word
    return "\\Q" + word.replace("\\E", "\\E\\\\E\\Q") + "\\E"


@dataclass(frozen=True)
class Step:
    """One normalisation step: ``lower``, or a regex replacement.

    ``rtrim`` drops trailing spaces after the replacement.
    """

    name: str
    pattern: str | None = None
    replacement: str = ""
    rtrim: bool = False

    def column(self, c: Column) -> Column:
        if self.pattern is None:
            return F.lower(c)
        out = F.regexp_replace(c, F.lit(self.pattern), F.lit(self.replacement))
        return F.rtrim(out) if self.rtrim else out

    def sql(self, expr: str) -> str:
        if self.pattern is None:
            return f"lower({expr})"
        out = f"regexp_replace({expr}, {sql_string(self.pattern)}, {sql_string(self.replacement)})"
        return f"rtrim({out})" if self.rtrim else out


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


LOWERCASE = Step("lowercase")
MASK_URLS = Step("mask_urls", URL_PATTERN, URL_TOKEN)
MASK_EMAILS = Step("mask_emails", EMAIL_LINE_PATTERN, "$1" + EMAIL_TOKEN)
MASK_EMAILS_BOUNDED = Step("mask_emails", EMAIL_PATTERN_BOUNDED, EMAIL_TOKEN)
MASK_EMOTICONS = Step("mask_emoticons", EMOTICON_PATTERN, EMOTICON_TOKEN)
MASK_CURRENCY = Step("mask_currency", CURRENCY_PATTERN, CURRENCY_TOKEN)
DROP_ENTITIES = Step("drop_entities", ENTITY_PATTERN, "")
MASK_NUMBERS = Step("mask_numbers", NUMBER_PATTERN, NUMBER_TOKEN)
STRIP_PUNCTUATION = Step("strip_punctuation", PUNCTUATION_PATTERN, " ", rtrim=True)
DROP_CSS_WORDS = Step("drop_css_words", word_list_pattern(CSS_WORDS, last_is_prefix=True))
DROP_HTML_WORDS = Step("drop_html_words", word_list_pattern(HTML_WORDS, last_is_prefix=True))
DROP_SHORT_WORDS = Step("drop_short_words", SHORT_WORD_PATTERN)
DROP_KNOWN_WORDS = Step("drop_known_words", word_list_pattern(KNOWN_WORDS, last_is_prefix=True))
DROP_ANOMALIES = Step("drop_anomalies", ANOMALY_PATTERN)

# The thirteen default steps, in the order they are applied.
DEFAULT_STEPS: tuple[Step, ...] = (
    LOWERCASE, MASK_URLS, MASK_EMAILS, MASK_EMOTICONS, MASK_CURRENCY, DROP_ENTITIES,
    MASK_NUMBERS, STRIP_PUNCTUATION, DROP_CSS_WORDS, DROP_HTML_WORDS, DROP_SHORT_WORDS,
    DROP_KNOWN_WORDS, DROP_ANOMALIES,
)
# Steps 9 to 13 are optional clean-ups.
REQUIRED_STEPS = DEFAULT_STEPS[:8]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Unicode full lower-casing, locale independent, with final sigma."""
    return LOWERCASE.column(_col(c))


def mask_urls(c: Column | str, pattern: str = URL_PATTERN) -> Column:
    """Replace ``www.`` addresses ending in de, com or co.uk by a placeholder."""
    return Step("mask_urls", pattern, URL_TOKEN).column(_col(c))


def mask_emails(c: Column | str, bounded: bool = False) -> Column:
    """Replace e-mail addresses with a known suffix by a placeholder.

    By default a match runs to the last known suffix on its line; with
    ``bounded`` each match stays within address characters.
    """
    return (MASK_EMAILS_BOUNDED if bounded else MASK_EMAILS).column(_col(c))


def mask_emoticons(c: Column | str) -> Column:
    """Replace ten listed smileys by a placeholder (case-sensitive)."""
    return MASK_EMOTICONS.column(_col(c))


def mask_currency(c: Column | str) -> Column:
    """Replace each dollar, euro and pound sign by a placeholder."""
    return MASK_CURRENCY.column(_col(c))


def drop_entities(c: Column | str) -> Column:
    """Delete nine named HTML character references without decoding them."""
    return DROP_ENTITIES.column(_col(c))


def mask_numbers(c: Column | str) -> Column:
    """Replace each run of ASCII digits by a placeholder."""
    return MASK_NUMBERS.column(_col(c))


def strip_punctuation(c: Column | str) -> Column:
    """Turn runs of punctuation, tab, line feed and space into one space; rtrim."""
    return STRIP_PUNCTUATION.column(_col(c))


def drop_css_words(c: Column | str, words: Sequence[str] | None = None) -> Column:
    """Delete CSS-related words: the default list, or ``words`` matched whole."""
    return _apply(css_words_step(words), _col(c))


def drop_html_words(c: Column | str, words: Sequence[str] | None = None) -> Column:
    """Delete HTML-related words: the default list, or ``words`` matched whole."""
    return _apply(html_words_step(words), _col(c))


def drop_short_words(c: Column | str, max_len: int = 2) -> Column:
    """Delete words of 1 to ``max_len`` ASCII word characters or apostrophes."""
    step = Step("drop_short_words", B + "[A-Za-z0-9_']{1,%d}" % max_len + B)
    return step.column(_col(c))


def drop_known_words(c: Column | str, words: Sequence[str] | None = None) -> Column:
    """Delete corpus-specific names: the default ones, or ``words`` matched whole."""
    return _apply(known_words_step(words), _col(c))


def drop_anomalies(c: Column | str, pattern: str = ANOMALY_PATTERN) -> Column:
    """Delete words made only of three or more lower-case ``a``."""
    return Step("drop_anomalies", pattern).column(_col(c))


def _words_step(name: str, default: Step, words: Iterable[str] | None) -> Step | None:
    """``default`` when ``words`` is None; None when the list has no word."""
    if words is None:
        return default
    cleaned = clean_words(words)
    return Step(name, word_list_pattern(cleaned)) if cleaned else None


def clean_words(words: Iterable[str]) -> list[str]:
    """Trim words, drop empty ones and repeats; longest first for the regex."""
    seen = {w.strip() for w in words if w is not None and w.strip()}
    return sorted(seen, key=lambda w: (-len(w), w))


def css_words_step(words: Iterable[str] | None = None) -> Step | None:
    return _words_step("drop_css_words", DROP_CSS_WORDS, words)


def html_words_step(words: Iterable[str] | None = None) -> Step | None:
    return _words_step("drop_html_words", DROP_HTML_WORDS, words)


def known_words_step(words: Iterable[str] | None = None) -> Step | None:
    return _words_step("drop_known_words", DROP_KNOWN_WORDS, words)


def _apply(step: Step | None, c: Column) -> Column:
    return c if step is None else step.column(c)


def steps_with_word_lists(css: Iterable[str] | None = None,
                          html: Iterable[str] | None = None,
                          known: Iterable[str] | None = None) -> tuple[Step, ...]:
    """The default chain with caller-supplied word lists for steps 9, 10 and 12.

    A supplied list with no word leaves its step out.
    """
    replace = {
        DROP_CSS_WORDS.name: (css, css_words_step),
        DROP_HTML_WORDS.name: (html, html_words_step),
        DROP_KNOWN_WORDS.name: (known, known_words_step),
    }
    out = []
    for step in DEFAULT_STEPS:
        words, make = replace.get(step.name, (None, None))
        if words is not None:
            step = make(words)
        if step is not None:
            out.append(step)
    return tuple(out)


def normalize_column(c: Column | str, steps: Sequence[Step | Callable[[Column], Column]]
                     = DEFAULT_STEPS) -> Column:
    """Apply ``steps`` in order to ``coalesce(c, '')``; never null.

    A step is a :class:`Step` or any ``Column -> Column`` function.
    """
    out = F.coalesce(_col(c), F.lit(""))
    for step in steps:
        out = step.column(out) if isinstance(step, Step) else step(out)
    return out


def normalize_sql(input_col: str, steps: Sequence[Step] = DEFAULT_STEPS) -> str:
    """Spark SQL expression applying ``steps`` to ``coalesce(input_col, '')``."""
    expr = f"coalesce(`{input_col}`, '')"
    for step in steps:
        if not isinstance(step, Step):
            raise TypeError("only Step instances have a SQL form; got %r" % (step,))
        expr = step.sql(expr)
    return expr


def normalize_text(df: DataFrame, input_col: str = "text", output_col: str = "normalized_text",
                   steps: Sequence[Step | Callable[[Column], Column]] = DEFAULT_STEPS) -> DataFrame:
    """Add ``output_col``, the normalised text, beside the original column."""
    return df.withColumn(output_col, normalize_column(input_col, steps))
