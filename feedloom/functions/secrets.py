"""Credential redaction for free text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F

from feedloom.functions.text import ws_class

_WS = ws_class()
_NON_WS = ws_class(negate=True)
_WS_BODY = _WS[1:-1]

# Secret shapes, applied in this order; every match becomes "***".
# A bare "Bearer abc" (no ':' or '=') is deliberately not matched.
SECRET_PATTERNS = (
    r"shp(at|ca|pa|ss)_[A-Za-z0-9]{8,}",                                   # shop access tokens
    r"sk-[A-Za-z0-9_\-]{16,}",                                             # secret API keys
    rf"(?iu)(bearer|token|api[_-]?key|password){_WS}*[:=]{_WS}*{_NON_WS}+",  # credential assignments
    rf"(?iu)https://discord(app)?\.com/api/webhooks/{_NON_WS}+",           # chat webhook URLs
    rf"://[^/{_WS_BODY}:@]+:[^/{_WS_BODY}@]+@",                            # user:password in a URL
)

REDACTED = "***"
MIN_LITERAL_LENGTH = 8


def redact(c: Column, literals: Iterable[str] = ()) -> Column:
    """Replace known secret literals (8+ characters), then the secret patterns, with ***."""
    out = c
    for literal in literals:
        if literal and len(literal) >= MIN_LITERAL_LENGTH:
            out = F.replace(out, F.lit(literal), F.lit(REDACTED))
    for pattern in SECRET_PATTERNS:
        out = F.regexp_replace(out, pattern, REDACTED)
    return out
