"""Column-level building blocks shared by every job; all are JVM-side expressions."""

from ledgerline.functions.numbers import parse_number, parse_whole_number, NUMBER_PATTERN
from ledgerline.functions.text import WHITESPACE_CLASS, strip_unicode, KEYWORDS, keyword_flags
from ledgerline.functions.formatting import money_text, percent_text

__all__ = [
    "parse_number",
    "parse_whole_number",
    "NUMBER_PATTERN",
    "WHITESPACE_CLASS",
    "strip_unicode",
    "KEYWORDS",
    "keyword_flags",
    "money_text",
    "percent_text",
]
