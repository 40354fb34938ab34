"""HTML to text, white-space flattening and tokenising, as native expressions.

These are the corpus's text rules, written with ``regexp_replace``,
``split`` and array functions so that they run in the JVM next to the scan.
"""

from __future__ import annotations

import html.entities
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------- HTML markup

# Comments, script and style elements with their content (to the end of the
# text when unclosed), and every tag: '<' then a letter, '!', '?' or '/', up to
# the first '>' outside a quoted attribute value.  Case-insensitive.  A comment
# that never closes is read as a tag.
MARKUP_PATTERN = (
    r"(?is)<!--.*?-->"
    r"|<script\b[^>]*>.*?(?:</script\s*>|\z)"
    r"|<style\b[^>]*>.*?(?:</style\s*>|\z)"
    r"|<[a-z!?/](?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+>"
)

# Character references: decimal, hexadecimal and named (with or without ';').
CHARREF_PATTERN = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?)"


@lru_cache(maxsize=1)
def _entity_tables() -> tuple[dict[str, dict[str, str]], dict[str, str]]:
    """HTML5 named references grouped by first letter, and the legacy names.

    Built from the standard library's HTML5 table.  Legacy names (those that
    also work without ';') are looked up as prefixes.
    """
    by_first: dict[str, dict[str, str]] = {}
    for name, value in html.entities.html5.items():
        by_first.setdefault(name[0], {})[name] = value
    legacy = {k: v for k, v in html.entities.html5.items() if not k.endswith(";")}
    return by_first, legacy


def _literal_map(d: dict[str, str]) -> Column:
    items = sorted(d.items())
    return F.map_from_arrays(F.array(*[F.lit(k) for k, _ in items]),
                             F.array(*[F.lit(v) for _, v in items]))


@lru_cache(maxsize=1)
def _windows_1252_c1() -> dict[int, str]:
    """Numeric references 0x80-0x9F read as Windows-1252, per HTML5."""
    out = {}
    for b in range(0x80, 0xA0):
        try:
            out[b] = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            pass
    return out


def _codepoint_char(cp: Column) -> Column:
    """The character of code point ``cp`` (0 < cp <= 0x10FFFF, not a surrogate)."""
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")


def _decode_numeric(ref: Column) -> Column:
    is_hex = ref.substr(3, 1).isin("x", "X")
    digits = F.regexp_extract(ref, r"^&#[xX]?([0-9a-fA-F]+)", 1)
    # Leading zeros do not count toward overflow.
    significant = F.regexp_replace(digits, "^0+", "")
    too_long = F.length(significant) > 8
    # conv's base argument must be a literal; branch on it instead.
    cp = F.when(too_long, F.lit(None).cast("bigint")).otherwise(
        F.when(is_hex, F.conv(F.when(significant == "", "0").otherwise(significant), 16, 10))
        .otherwise(F.conv(F.when(significant == "", "0").otherwise(significant), 10, 10))
        .cast("bigint")
    )
    c1 = _windows_1252_c1()
    c1_map = F.create_map(*[x for k, v in sorted(c1.items()) for x in (F.lit(k).cast("bigint"), F.lit(v))])
    replacement = "�"
    return (
        F.when(cp.isNull() | (cp == 0) | (cp > 0x10FFFF) | cp.between(0xD800, 0xDFFF), F.lit(replacement))
        .when(cp.between(0x80, 0x9F), F.coalesce(F.element_at(c1_map, cp), _codepoint_char(cp)))
        .otherwise(_codepoint_char(cp))
    )


def _decode_named(ref: Column) -> Column:
    by_first, legacy = _entity_tables()
    name = F.substr(ref, F.lit(2))
    nested = F.create_map(*[x for first, d in sorted(by_first.items())
                            for x in (F.lit(first), _literal_map(d))])
    exact = F.element_at(F.element_at(nested, name.substr(1, 1)), name)
    legacy_map = _literal_map(legacy)
    longest = max(len(k) for k in legacy)
    prefix = F.lit(None).cast("string")
    # Longest legacy name that is a prefix of the reference wins.
    for n in range(2, longest + 1):
        hit = F.element_at(legacy_map, name.substr(1, n))
        prefix = F.when((F.length(name) > n) & hit.isNotNull(),
                        F.concat(hit, F.substr(name, F.lit(n + 1)))).otherwise(prefix)
    return F.coalesce(exact, prefix, ref)


def decode_charref(ref: Column) -> Column:
    """Decode one matched character reference by the HTML5 text-content rules."""
    return F.when(ref.startswith("&#"), _decode_numeric(ref)).otherwise(_decode_named(ref))


def decode_charrefs(c: Column) -> Column:
    """Decode every character reference in ``c`` once.

    The text is cut at the references (``split``) and the references are
    collected in order (``regexp_extract_all``); both use the same pattern, so
    there is one more piece than references.  Text without '&' is returned
    as is.
    """
    pieces = F.split(c, CHARREF_PATTERN, -1)
    refs = F.regexp_extract_all(c, F.lit(CHARREF_PATTERN), 0)
    rejoined = F.concat(
        F.get(pieces, 0),
        F.array_join(
            F.zip_with(refs, F.slice(pieces, 2, F.size(pieces)),
                       lambda r, p: F.concat(decode_charref(r), p)),
            "",
        ),
    )
    return F.when(F.instr(c, "&") == 0, c).otherwise(rejoined)


def strip_markup(c: Column) -> Column:
    """Remove comments, script and style elements and tags; keep text nodes.

    No tag closes after the last '>', so only the text up to it is searched;
    otherwise each '<' after it would be followed to the end.  An element left
    open there takes the rest of the text with it, which shows by the mark
    after the searched part being gone.  In the same way no comment closes
    after the last '-->', so what opens one there is masked and read as a tag.
    """
    mark, opened = "\x00\x01\x00", "<!\x00\x02\x00"
    rest = F.substring_index(c, ">", -1)
    searched = F.substr(c, F.lit(1), F.length(c) - F.length(rest))
    open_end = F.substring_index(searched, "-->", -1)
    masked = F.when(~open_end.contains("<!--"), searched).otherwise(F.concat(
        F.substr(searched, F.lit(1), F.length(searched) - F.length(open_end)),
        F.replace(open_end, F.lit("<!--"), F.lit(opened))))
    cleaned = F.replace(F.regexp_replace(F.concat(masked, F.lit(mark)), F.lit(MARKUP_PATTERN), F.lit("")),
                        F.lit(opened), F.lit("<!--"))
    return (F.when(~c.contains("<"), c)
            .when(cleaned.endswith(mark), F.concat(
                F.substr(cleaned, F.lit(1), F.length(cleaned) - len(mark)), rest))
            .otherwise(cleaned))


def html_to_text(c: Column | str) -> Column:
    """Visible text of an HTML fragment: markup removed, references decoded.

    Text nodes (title included) join with nothing added; white space is kept.
    Any '<' not starting a tag is text.  Null gives null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return decode_charrefs(strip_markup(c))


# ------------------------------------------------------------- white space

# W: tab, LF, VT, FF, CR, U+001C-U+001F, U+0085 and Unicode separators.
_W = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
# Line breaks: LF, VT, FF, CR, U+001C-U+001E, U+0085, U+2028, U+2029.
_LB = r"[\n-\r\x1c-\x1e\x85\u2028\u2029]"
WS_RUN_PATTERN = rf"(?<!{_W}){_W}*(?:{_LB}| {{2}}){_W}*"
WS_ENDS_PATTERN = rf"\A{_W}+|(?<!{_W}){_W}+\z"


def flatten_whitespace(c: Column | str) -> Column:
    """One line: a white-space run holding a line break or two spaces becomes
    one space, then white space at both ends is removed.  Null gives null."""
    c = F.col(c) if isinstance(c, str) else c
    one_line = F.regexp_replace(c, F.lit(WS_RUN_PATTERN), F.lit(" "))
    return F.regexp_replace(one_line, F.lit(WS_ENDS_PATTERN), F.lit(""))


def visible_text(c: Column | str) -> Column:
    """The corpus's clean text: ``flatten_whitespace(html_to_text(c))``."""
    return flatten_whitespace(html_to_text(c))


# ---------------------------------------------------------------- tokenising

# The single white-space characters that separate tokens.
_SEP = r"[ \t\n\x0B\f\r]"


def tokens_keep_empty(c: Column | str) -> Column:
    """Lower-case, then split at every single white-space character.

    Empty strings between adjacent separators and a leading empty string are
    tokens; trailing empty strings are dropped; '' gives one empty token.
    Matches ``pyspark.ml.feature.Tokenizer``.
    """
    c = F.col(c) if isinstance(c, str) else c
    low = F.lower(c)
    trimmed = F.regexp_replace(low, F.lit(_SEP + r"+\z"), F.lit(""))
    return (F.when(low == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, _SEP, -1)))


def tokens_drop_empty(c: Column | str) -> Column:
    """Lower-case, split at white-space runs and keep only non-empty tokens."""
    c = F.col(c) if isinstance(c, str) else c
    return F.array_remove(F.split(F.lower(c), _SEP + "+", -1), "")
