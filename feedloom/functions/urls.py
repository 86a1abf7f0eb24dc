"""URL checks and rewrites."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from feedloom.functions.text import ws_class

_WS = ws_class()[1:-1]
# After optional leading white space: http:// or https://, any case.
_HTTP = rf"(?i)^[{_WS}]*https?://"
# scheme :// user : password @ with user free of '/', white space, ':' and '@',
# and password free of '/', white space and '@'; any case.
_CREDENTIALS = rf"(?i)^[{_WS}]*[a-z][a-z0-9+.\-]*://[^/{_WS}:@]+:[^/{_WS}@]+@"


def plain_url(c: Column) -> Column:
    """Whether text is clearly a URL without a problem, told without a pattern. Most are."""
    return (c.startswith("https://") | c.startswith("http://")) & ~F.contains(c, F.lit("@"))


def plain_urls(joined: Column) -> Column:
    """Whether comma-joined text is clearly a list of URLs without a problem."""
    return (joined.startswith("https://") | joined.startswith("http://")) & ~F.contains(joined, F.lit("@")) & ~joined.rlike(",(?!https?://)")


def url_problem(c: Column) -> Column:
    """NULL when the URL is fine or empty; 'not_http' unless it is http(s) (after
    trimming, any case); 'credentials' when it embeds user:password@."""
    return (
        F.when(c.isNull() | (c == "") | plain_url(c), F.lit(None).cast("string"))
        .when(~c.rlike(_HTTP), F.lit("not_http"))
        .when(F.contains(c, F.lit("@")) & c.rlike(_CREDENTIALS), F.lit("credentials"))
    )


def add_variant_url(url: Column, item_id: Column) -> Column:
    """Append variant=<id> with '?' or '&', before any fragment; unchanged when
    the URL or the id is empty."""
    hash_at = F.instr(url, "#")
    head = F.when(hash_at > 0, F.substring(url, 1, hash_at - 1)).otherwise(url)
    frag = F.when(hash_at > 0, F.substring(url, hash_at, 1 << 30)).otherwise(F.lit(""))
    joiner = F.when(F.instr(head, "?") > 0, F.lit("&")).otherwise(F.lit("?"))
    rewritten = F.concat(head, joiner, F.lit("variant="), item_id, frag)
    return F.when((url == "") | F.coalesce(item_id == "", F.lit(True)), url).otherwise(rewritten)


def mask_domain(url: Column) -> Column:
    """Mask the first label of the host: two + two characters kept, or only the first
    when the label has four or fewer."""
    host = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"://([^/?#]*)", 1)).otherwise(url)
    dot = F.instr(host, ".")
    head = F.when(dot > 0, F.substring(host, 1, dot - 1)).otherwise(host)
    tail = F.when(dot > 0, F.substring(host, dot + 1, 1 << 30)).otherwise(F.lit(""))
    n = F.length(head)
    masked = F.when(
        n <= 4, F.concat(F.substring(head, 1, 1), F.lit("***"))
    ).otherwise(F.concat(F.substring(head, 1, 2), F.lit("***"), F.substring(head, -2, 2)))
    return F.when(tail != "", F.concat(masked, F.lit("."), tail)).otherwise(masked)
