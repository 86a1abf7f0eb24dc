"""Decimal parsing and money rendering."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from feedloom.functions.text import trim_ws, ws_class

_WS = ws_class()[1:-1]
# A finite decimal in ASCII digits: optional sign, digits with an optional point,
# optional exponent; surrounding white space is allowed (it is trimmed).
DECIMAL_PATTERN = rf"^[{_WS}]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[{_WS}]*$"

# Type used to compare amounts.
AMOUNT = "decimal(38,18)"


def is_decimal(c: Column) -> Column:
    """Whether text is a finite decimal."""
    return c.rlike(DECIMAL_PATTERN)


def comparable(amount: Column, text: Column | None = None) -> Column:
    """A value that orders amounts of any size: the nearest double, then the exact decimal.

    `text` is the amount as text, where it may lie outside the decimal's range."""
    rough = amount.cast("double") if text is None else trim_ws(text).try_cast("double")
    return F.struct(rough.alias("rough"), amount.alias("exact"))


def parse_amount(c: Column) -> Column:
    """Decimal text -> a comparable amount; NULL for junk, NaN, Infinity and underscores."""
    return F.when(c.rlike(DECIMAL_PATTERN), comparable(trim_ws(c).try_cast(AMOUNT), c))


def is_positive(c: Column) -> Column:
    """Whether decimal text is above zero, however small."""
    return c.rlike(rf"^[{_WS}]*[+]?[0.]*[1-9]")


def is_negative(c: Column) -> Column:
    """Whether decimal text is below zero, however little."""
    return c.rlike(rf"^[{_WS}]*-[0.]*[1-9]")


# Digits before the point, beyond which text such as 1e999999999 counts as junk.
MOST_DIGITS = 1000


def _large_amount(text: Column) -> Column:
    """Decimal text of any length, rounded half-up to two places digit by digit; NULL beyond
    MOST_DIGITS. The steps are lambdas over one value, so that each is computed once."""
    power = F.regexp_extract(text, r"[eE]\+?(-?[0-9]+)$", 1)
    exponent = F.when(power == "", 0).otherwise(F.coalesce(power.try_cast("long"), F.when(power.startswith("-"), -MOST_DIGITS << 32)))
    number = F.regexp_extract(text, r"^[+-]?([0-9.]+)", 1)
    digits, whole = F.replace(number, F.lit("."), F.lit("")), F.length(F.substring_index(number, ".", 1))
    parts = F.struct(F.when(text.startswith("-"), "-").otherwise("").alias("sign"), digits.alias("digits"), (whole + exponent).alias("point"))

    def cut(p: Column) -> Column:
        # Digits up to the cents, after zeros that take a carry, and whether the next one rounds up.
        padded, end = F.concat(F.lit("0000"), p.digits), F.greatest(p.point, F.lit(-3)).cast("int") + 6
        size = F.greatest(F.length(F.ltrim(p.digits, F.lit("0"))), F.lit(1))
        fits = p.point - F.length(p.digits) + size <= MOST_DIGITS
        return F.when(fits, F.struct(p.sign.alias("sign"), F.rpad(F.substr(padded, F.lit(1), end), end, F.lit("0")).alias("kept"),
                                     (F.substr(padded, end + 1, F.lit(1)) >= "5").alias("up")))

    def render(r: Column) -> Column:
        head = F.regexp_extract(r.kept, "^([0-9]*)[0-8]9*$", 1)
        digit = F.substr(r.kept, F.length(head) + 1, F.lit(1)).cast("int") + 1
        cents = F.when(r.up, F.rpad(F.concat(head, digit.cast("string")), F.length(r.kept), F.lit("0"))).otherwise(r.kept)
        return F.concat(r.sign, F.regexp_replace(cents, "^0*([0-9]+)([0-9]{2})$", "$1.$2"))

    return F.transform(F.transform(F.array(parts), cut), render)[0]


def money_text(c: Column, currency: Column) -> Column:
    """Decimal text -> 'amount CUR' rounded half-up to two places (NULL when unparsable).

    Casting the text straight to decimal(38,2) rounds half-up in one step, so no
    double rounding happens on long fractions. Amounts of more than 36 digits, which that type
    can't hold, are rounded as text."""
    text = F.when(is_decimal(c), trim_ws(c))
    amount = text.try_cast("decimal(38,2)")
    # A negative amount that rounds to zero keeps its sign.
    sign = F.when((amount == 0) & is_negative(c), "-").otherwise("")
    large = F.when(text.isNotNull(), _large_amount(text))
    return F.concat(F.coalesce(F.concat(sign, amount.cast("string")), large), F.lit(" "), F.upper(currency))
