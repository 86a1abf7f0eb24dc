"""Column expressions shared by the operators. Everything here is JVM-side except
the HTML entity decoder, which is an Arrow-batched pandas UDF."""

from feedloom.functions.text import (
    WHITESPACE, blank, clamp, collapse_ws, nonblank, rtrim_ws, trim_ws, ws_class,
)
from feedloom.functions.money import money_text, parse_amount
from feedloom.functions.ids import extract_id, gtin_valid, clean_gtin
from feedloom.functions.urls import add_variant_url, mask_domain, url_problem
from feedloom.functions.html import html_to_text
from feedloom.functions.secrets import redact
