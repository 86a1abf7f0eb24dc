"""Column functions against known input/output vectors."""

import pytest
from pyspark.sql import functions as F

from feedloom.functions.html import html_to_text
from feedloom.functions.ids import clean_gtin, extract_id, gtin_valid
from feedloom.functions.money import money_text, parse_amount
from feedloom.functions.secrets import redact
from feedloom.functions.text import WHITESPACE, all_trimmed, clamp, collapse_ws, trim_ws
from feedloom.functions.urls import add_variant_url, mask_domain, plain_urls, url_problem


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_whitespace_set_matches_python_isspace():
    assert WHITESPACE == "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


@pytest.mark.parametrize(
    "raw,expected",
    [("19.9", "19.90 USD"), ("0.005", "0.01 USD"), ("2.675", "2.68 USD"), ("-2.675", "-2.68 USD"),
     ("1e2", "100.00 USD"), (" 5 ", "5.00 USD"), ("　5 ", "5.00 USD"),
     ("abc", None), ("NaN", None), ("Infinity", None), ("1_000", None), ("", None), (None, None),
     ("١٢", None)],
)
def test_money(spark, raw, expected):
    assert one(spark, lambda c: money_text(c, F.lit("usd")), raw) == expected


def test_parsed_amounts_keep_exact_value(spark):
    assert str(one(spark, parse_amount, "2.6749").exact) == "2.674900000000000000"


@pytest.mark.parametrize(
    "html,text",
    [("<p>a</p><p>b</p>", "a b"), ("a &amp; b", "a & b"), ("<br>x", "x"), ("<BR/>x<br />y", "x y"),
     ("Caf&eacute; &#8217;s &#x41;", "Café ’s A"), ("<script>var a=1;</script>t", "var a=1; t"),
     ("&lt;p&gt;", "<p>"), (None, ""), ("", ""), ("a　  b", "a b")],
)
def test_html_to_text(spark, html, text):
    assert one(spark, html_to_text, html) == text


@pytest.mark.parametrize("raw,expected", [("abcdef", "abc…"), ("ab", "ab"), ("abcd", "abcd"), ("ab  cdef", "ab…"), (None, None)])
def test_clamp(spark, raw, expected):
    assert one(spark, lambda c: clamp(c, 4), raw) == expected


@pytest.mark.parametrize(
    "gid,num",
    [("gid://store/ProductVariant/42", "42"), ("gid://store/ProductVariant/42?x=1", "42"), ("456", "456"),
     ("nonsense", ""), (None, ""), ("n/a", ""), ("gid://x/42#frag", "42"), ("gid://x/4a2", "")],
)
def test_extract_id(spark, gid, num):
    assert one(spark, extract_id, gid) == num


@pytest.mark.parametrize(
    "barcode,gtin",
    [("00-1234 5678905", "0012345678905"), ("0012345678905", "0012345678905"), ("0012345678904", None),
     ("12345", None), ("abcdefgh", None), ("N/A", None), (None, None), ("96385074", "96385074")],
)
def test_clean_gtin(spark, barcode, gtin):
    assert one(spark, clean_gtin, barcode) == gtin


def test_gtin_valid_is_uncleaned(spark):
    assert one(spark, gtin_valid, "0012345678905") is True
    assert one(spark, gtin_valid, "00-12345678905") is False


@pytest.mark.parametrize(
    "url,problem",
    [("http://a.com", None), ("https://a.com", None), ("", None), (None, None), ("ftp://a.com", "not_http"),
     ("HTTPS://A.COM", None), ("https://user:pass@a.com", "credentials"), ("  ", "not_http"),
     (" https://a.com ", None), ("https://a.com/x:y@z", None)],
)
def test_url_problem(spark, url, problem):
    assert one(spark, url_problem, url) == problem


@pytest.mark.parametrize(
    "url,expected",
    [("/t", "/t?variant=9"), ("/t?x=1", "/t?x=1&variant=9"), ("/t#frag", "/t?variant=9#frag"),
     ("/t?x=1#a#b", "/t?x=1&variant=9#a#b"), ("", ""), (None, None)],
)
def test_add_variant_url(spark, url, expected):
    assert one(spark, lambda c: add_variant_url(c, F.lit("9")), url) == expected


def test_add_variant_url_without_id(spark):
    assert one(spark, lambda c: add_variant_url(c, F.lit("")), "/t") == "/t"


@pytest.mark.parametrize(
    "url,masked",
    [("https://verylongshop.example/x", "ve***op.example"), ("abc", "a***"), ("https://abcd.example", "a***.example"),
     ("http://shop.example?x", "s***.example"), (None, None)],
)
def test_mask_domain(spark, url, masked):
    assert one(spark, mask_domain, url) == masked


@pytest.mark.parametrize(
    "text,expected",
    [
        # the secrets below are made up for the test
        ("token shpat_abcdefgh123 end", "token *** end"),
        ("key sk-abcdefghijklmnop1234 x", "key *** x"),
        ("password = hunter22", "***"),
        ("API_KEY: abc", "***"),
        ("hook https://discord.com/api/webhooks/1/abc now", "hook *** now"),
        ("ftp://bob:pw@host/x", "ftp***host/x"),
        ("Bearer abc", "Bearer abc"),
        ("plain text", "plain text"),
    ],
)
def test_redact(spark, text, expected):
    assert one(spark, redact, text) == expected


def test_redact_literals(spark):
    # a made-up secret literal for the test
    assert one(spark, lambda c: redact(c, ["s3cr3t-value", "short"]), "a s3cr3t-value short") == "a *** short"


def test_trim_unicode(spark):
    assert one(spark, trim_ws, "　 ab c \u0085\x1f") == "ab c"


@pytest.mark.parametrize(
    "text",
    ["a &amp;lt; b", "&copy2024 &amp; more", "&lt;b&gt; &#8217;s &eacute;", "x & y", "&amp;amp;", "&#x27;q&#39;",
     "&notanentity; &amp;", "Caf&eacute; &middot; &nbsp;", "&#128; &#0;", "&AMP; &Amp;"],
)
def test_entity_decoding_equals_stdlib(spark, text):
    import html as std

    from feedloom.functions.html import decode_entities

    assert one(spark, decode_entities, text) == std.unescape(text)


def test_small_negative_money_keeps_its_sign(spark):
    from feedloom.functions.money import money_text

    rows = spark.createDataFrame([("-0.001",), ("0.001",), ("-0",), ("-1.5",)], "amount string")
    assert [r[0] for r in rows.select(money_text(F.col("amount"), F.lit("usd"))).collect()] == ["-0.00 USD", "0.00 USD", "0.00 USD", "-1.50 USD"]


def test_reference_cut_short_by_another(spark):
    from feedloom.functions.html import html_to_text

    assert spark.range(1).select(html_to_text(F.lit("&reg&lt;;"))).first()[0] == "\u00ae<;"


def test_long_amounts_are_rounded_half_up(spark):
    from decimal import ROUND_HALF_UP, Context, Decimal

    texts = ["9" * 40 + ".995", "9" * 40 + ".994", "-" + "9" * 50, "1e999", "1e1000", "12345678901234567890123456789012345678901234567890e-10", "." + "9" * 50 + "e45"]
    exact = Context(prec=1002, rounding=ROUND_HALF_UP)
    expected = [None if t == "1e1000" else f"{Decimal(t).quantize(Decimal('0.01'), context=exact):f} USD" for t in texts]
    rows = spark.createDataFrame([(t,) for t in texts], "amount string")
    assert [r[0] for r in rows.select(money_text(F.col("amount"), F.lit("usd"))).collect()] == expected


def test_weights_between_two_roundings(spark):
    from feedloom.operators.mapping import _general_format

    values = [float(f"{n}5e{e}") for n in range(100001, 999999, 9973) for e in (-9, -6, -3, 0, 12)]
    rows = spark.createDataFrame([(v,) for v in values], "weight double")
    assert [r[0] for r in rows.select(_general_format(F.col("weight"))).collect()] == [f"{v:g}" for v in values]


@pytest.mark.parametrize(
    "texts,expected",
    [(["a b", "c"], True), (["a", " b"], False), (["a\u3000", "b"], False), (["a", ""], False), (["a", None], False), (["a\tb"], True)],
)
def test_texts_that_need_no_trimming(spark, texts, expected):
    assert one(spark, all_trimmed, texts, "array<string>") is expected


@pytest.mark.parametrize("text", ["a b", "a  b", "a\tb", "a \t b", "\t a", "a \u3000\u3000b  c d\n", " \u00a0 ", "a\n\nb \n"])
def test_white_space_collapses_like_split_and_join(spark, text):
    assert one(spark, collapse_ws, text) == " ".join(text.split())


@pytest.mark.parametrize(
    "urls,plain",
    [("https://a.example/1,http://a.example/2", True), ("https://a.example/1,2", False), ("ftp://a.example/1", False),
     ("https://a.example/1,https://u:p@a.example/2", False)],  # made-up credentials
)
def test_plain_url_lists(spark, urls, plain):
    assert one(spark, plain_urls, urls) is plain


def test_every_check_digit_of_every_gtin_length(spark):
    """One of ten last digits is right, whatever the length."""
    codes = [("1234567890123"[:n - 1] + str(d),) for n in (8, 12, 13, 14) for d in range(10)]
    valid = spark.createDataFrame(codes, "v string").where(gtin_valid(F.col("v")))
    assert sorted(r.v for r in valid.collect()) == ["12345670", "123456789012", "12345678901231", "1234567890128"]
