"""Unicode-aware trimming, whitespace collapsing and length clamping."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters that count as white space when trimming: the same set as Python's
# str.isspace() (ASCII controls, the information separators, NEL, no-break space,
# the Unicode space separators, line and paragraph separators, ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def ws_class(negate: bool = False) -> str:
    """A Java regex character class matching one white-space character. Java tests a class
    member by member beyond Latin-1, so neighbours there are given as ranges."""
    body = "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE if ord(ch) < 256 or ch in "\u1680\u202f\u205f\u3000")
    body += r"\x{2000}-\x{200a}\x{2028}-\x{2029}"
    return f"[{'^' if negate else ''}{body}]"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    Trimming a set of characters is slow, so text that begins and ends with visible ASCII
    characters, as most does, is told by comparisons and left alone."""
    last = F.substring(c, -1, 1)
    bare = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def rtrim_ws(c: Column) -> Column:
    return F.rtrim(c, F.lit(WHITESPACE))


# Runs of white space other than a single space, which needs no replacement.
_UNEVEN = f"(?:{ws_class()}(?<! )| {ws_class()}){ws_class()}*"


def collapse_ws(c: Column) -> Column:
    """Collapse runs of white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(c, _UNEVEN, " "))


# An edge of an entry in joined text that trimming would change, or an empty entry.
_UNTRIMMED = f"\x01(?:[{ws_class()[1:-1]}\x01]|(?<={ws_class()}\x01))"


def all_trimmed(texts: Column) -> Column:
    """Whether no text of an array is NULL, empty, or has white space at an end. The array is looked
    at as one text, as Spark interprets functions on single elements. An element that holds the
    separator only makes the answer more often no."""
    return ~F.concat(F.lit("\x01"), F.array_join(texts, "\x01", " "), F.lit("\x01")).rlike(_UNTRIMMED)


def blank(c: Column) -> Column:
    """True when the value is NULL or the empty string."""
    return F.coalesce(c == F.lit(""), F.lit(True))


def nonblank(c: Column) -> Column:
    """The value itself, or NULL when it is the empty string."""
    return F.nullif(c, F.lit(""))


def clamp(c: Column, limit: int) -> Column:
    """Keep values of at most `limit` characters; otherwise keep limit-1 characters,
    strip trailing white space and append an ellipsis."""
    cut = F.concat(rtrim_ws(F.substring(c, 1, limit - 1)), F.lit("…"))
    return F.when(F.length(c) <= limit, c).otherwise(cut)
