"""HTML description -> plain text.

Tags are removed and HTML5 character references decoded by Spark's own functions, with the
tables of the standard library. A Python function would make Spark hold back whole catalog
rows, on disk if they are many, until their texts return."""

from __future__ import annotations

import html
from html.entities import html5

from pyspark.sql import Column, functions as F

from feedloom.functions.text import collapse_ws, ws_class

# Closing block tags and <br> become a space so words do not run together.
_BLOCK_TAGS = r"(?i)<(?:/(?:p|div|li|h[1-6]|tr)>|br" + ws_class() + r"*/?>)"
_ANY_TAG = r"<[^>]+>"


# Named references by name, and the old names that need no semicolon, longest first.
_NAMED = "\x02".join(f"{name}\x01{text}" for name, text in html5.items() if name.endswith(";"))
_OLD_NAMES = sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
# What numbers below 160 stand for: some mean a Windows-1252 character or nothing.
_LOW_NUMBERS = [html.unescape(f"&#{n};") for n in range(160)]


def _code_point(number: Column) -> Column:
    """The character that a numeric reference stands for."""
    text = F.decode(F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(number), 8, "0"))), "UTF-32")
    return (
        F.when(number < len(_LOW_NUMBERS), F.get(F.split(F.lit("\x01".join(_LOW_NUMBERS)), "\x01"), number.cast("int")))
        .when(number.between(0xD800, 0xDFFF) | (number > 0x10FFFF), "\ufffd")
        .when(number.between(0xFDD0, 0xFDEF) | (number.bitwiseAND(0xFFFE) == 0xFFFE), "")
        .otherwise(text)
    )


def _after_ampersand(part: Column) -> Column:
    """The text behind an '&', up to the next one, with its reference decoded."""
    hexadecimal = F.regexp_extract(part, "^#[xX]0*([0-9a-fA-F]+)", 1)
    decimal = F.regexp_extract(part, "^#0*([0-9]+)", 1)
    # Nine digits are beyond all characters in either base.
    number = (F.when(hexadecimal != "", F.conv(F.substring(hexadecimal, 1, 9), 16, 10))
              .when(decimal != "", F.substring(decimal, 1, 9)).cast("long"))
    name = F.regexp_extract(part, "^[^\t\n\f <&#;]{1,32};", 0)
    named = F.when(name != "", F.try_element_at(F.str_to_map(F.lit(_NAMED), F.lit("\x02"), F.lit("\x01")), name))
    old = F.regexp_extract(part, f"^({'|'.join(_OLD_NAMES)});?", 1)
    known = F.try_element_at(F.str_to_map(F.lit("\x02".join(f"{n}\x01{html5[n]}" for n in _OLD_NAMES)), F.lit("\x02"), F.lit("\x01")), old)
    return (
        F.when(part.startswith("#"), F.when(number.isNotNull(), F.concat(
            _code_point(number), F.regexp_replace(part, "^#([xX][0-9a-fA-F]+|[0-9]+);?", ""))))
        .when(named.isNotNull(), F.concat(named, F.substr(part, F.length(name) + 1)))
        .when(old != "", F.concat(known, F.substr(part, F.length(old) + 1)))
    )


def _unescape(c: Column) -> Column:
    """Decode every character reference as html.unescape does. No reference holds an '&'."""
    parts = F.split(c, "&")
    decoded = F.transform(F.slice(parts, 2, F.size(parts)), lambda p: F.coalesce(_after_ampersand(p), F.concat(F.lit("&"), p)))
    return F.concat(parts[0], F.array_join(decoded, ""))


# Frequent references decoded natively; their values come from html.unescape itself.
# "&amp;" is decoded last so that "&amp;lt;" stays "&lt;" as one decoding pass gives.
COMMON_REFERENCES = (
    "&lt;", "&gt;", "&quot;", "&apos;", "&#39;", "&nbsp;", "&middot;", "&copy;", "&reg;", "&trade;", "&times;",
    "&eacute;", "&egrave;", "&hellip;", "&mdash;", "&ndash;", "&rsquo;", "&lsquo;", "&rdquo;", "&ldquo;",
    "&deg;", "&#8217;", "&#8216;", "&#8220;", "&#8221;", "&#8211;", "&#8212;", "&#8230;",
)
_DECODED = {ref: html.unescape(ref) for ref in COMMON_REFERENCES}


# The few that most texts make do with. Each replacement reads the whole text.
_BASIC = ("&lt;", "&gt;", "&quot;", "&#39;", "&nbsp;")


def _other_than(references: tuple[str, ...]) -> str:
    """A pattern for references that are neither "&amp;" nor among these."""
    return "&(?!(?:" + "|".join(ref[1:-1] for ref in (*references, "&amp;")) + ");)"


def _decode(c: Column, references: tuple[str, ...]) -> Column:
    for ref in references:
        c = F.replace(c, F.lit(ref), F.lit(_DECODED[ref]))
    return F.replace(c, F.lit("&amp;"), F.lit("&"))


def decode_entities(c: Column, source: Column | None = None) -> Column:
    """Decode character references exactly as html.unescape does. `source` is a text whose
    references include those of `c`; it tells which decoder a row needs."""
    source = c if source is None else source
    return (
        F.when(~F.contains(source, F.lit("&")), c)
        .when(~source.rlike(_other_than(_BASIC)), _decode(c, _BASIC))
        .when(~source.rlike(_other_than(COMMON_REFERENCES)), _decode(c, COMMON_REFERENCES))
        .otherwise(_unescape(c))
    )


def html_to_text(c: Column) -> Column:
    """Block tags and <br> -> space, every other tag -> space, references decoded, white
    space collapsed and trimmed. NULL or empty input gives ''."""
    plain = F.regexp_replace(F.regexp_replace(c, _BLOCK_TAGS, " "), _ANY_TAG, " ")
    return F.coalesce(collapse_ws(decode_entities(plain, c)), F.lit(""))
