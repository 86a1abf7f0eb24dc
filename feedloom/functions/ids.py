"""Global-id parsing and GTIN checks."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from feedloom.functions.text import ws_class
from feedloom.schema import GTIN_LENGTHS

_TRAILING_ID = r"(?s)/([0-9]+)(?:[?#].*)?\z"


def extract_id(c: Column) -> Column:
    """Trailing digits of a global id (ignoring a query or fragment); bare digits are
    accepted; anything else, and NULL, gives ''."""
    s = F.coalesce(c, F.lit(""))
    hit = F.regexp_extract(s, _TRAILING_ID, 1)
    tail = F.substring_index(s, "/", -1)
    return F.when(hit != "", hit).when(tail.rlike(r"^[0-9]+\z"), tail).otherwise(F.lit(""))


def _check_digit_ok(digits: Column) -> Column:
    """GS1 mod-10 over at most 14 digits: weights 1, 3, 1, ... from the right, beginning with the
    check digit, give a sum that ends in 0."""
    number = digits.cast("long")
    total = number % 10
    for pos in range(1, 14):
        total = total + F.call_function("div", number, F.lit(10**pos)) % 10 * (3 if pos % 2 == 1 else 1)
    return total % 10 == 0


def gtin_valid(c: Column) -> Column:
    """True when the text is 8, 12, 13 or 14 ASCII digits with a correct check digit."""
    lengths_ok = F.length(c).isin(*GTIN_LENGTHS) & c.rlike(r"^[0-9]+$")
    return F.when(lengths_ok, _check_digit_ok(c)).otherwise(F.lit(False))


def bare_barcode(c: Column) -> Column:
    """A barcode without white space and hyphens."""
    return F.regexp_replace(c, ws_class()[:-1] + "\\-]", "")


def clean_gtin(c: Column) -> Column:
    """Drop white space and hyphens; a valid GTIN is returned, anything else is NULL."""
    cleaned = bare_barcode(c)
    return F.when(gtin_valid(cleaned), cleaned)
