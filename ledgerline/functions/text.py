"""Unicode-aware text helpers for headlines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() white space set, as a regex character class usable by both
# Java regex (Spark) and RE2 (DuckDB): U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# The same set as literal characters, for btrim (no regex needed).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The ten market keywords flagged on every headline, in stored column order.
KEYWORDS = (
    "earnings",
    "merger",
    "acquisition",
    "revenue",
    "profit",
    "loss",
    "growth",
    "decline",
    "bullish",
    "bearish",
)


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def keyword_flags(title: Column | str, keywords=KEYWORDS) -> list[Column]:
    """One never-null boolean per keyword: case-insensitive substring test."""
    t = F.lower(F.col(title) if isinstance(title, str) else title)
    return [F.coalesce(t.contains(k), F.lit(False)).alias(f"has_{k}") for k in keywords]
