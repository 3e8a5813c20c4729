"""Strict parsing of numbers that arrive as text.

Feeds print prices and volumes as strings. A value counts as a number when, after
optional surrounding Unicode white space, it is a plain decimal or exponent form
('12', '-3.5', '.5', '1.234e6'). Everything else ('', 'NaN', 'null', 'abc',
'1,234.50', '-', Java-style '1.5d') becomes NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import WHITESPACE_CHARS, WHITESPACE_CLASS

# Group 1 holds the bare number without the surrounding white space.
NUMBER_PATTERN = (
    rf"^[{WHITESPACE_CLASS}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[{WHITESPACE_CLASS}]*$"
)
_INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bare(c: Column | str) -> Column:
    """The text without surrounding white space, or NULL if it holds anything but
    digits, signs, points and exponent marks ('NaN', 'abc', '1,234.50', '1.5d')."""
    s = F.btrim(_col(c), F.lit(WHITESPACE_CHARS))
    return F.when(F.translate(s, "0123456789eE.+-", "") == "", s)


# Spark's cast is more lenient than the number forms accepted here: it trims
# control characters, and takes NaN/Infinity spellings, a d/f type suffix and hex
# floats. Its result is kept only for text that starts with a digit, sign or
# point, ends with a digit or point, and has no hex marker; the rest takes the
# strict path. The checks use code points, which is cheaper than a regex.
_DIGIT_0, _DIGIT_9, _PLUS, _MINUS, _POINT = 48, 57, 43, 45, 46


def _strict_double(c: Column | str) -> Column:
    return _bare(c).try_cast("double")


def _plain(text: Column) -> Column:
    first = F.ascii(text)
    last = F.ascii(F.substring(text, -1, 1))
    first_ok = first.between(_DIGIT_0, _DIGIT_9) | first.isin(_PLUS, _MINUS, _POINT)
    last_ok = last.between(_DIGIT_0, _DIGIT_9) | (last == _POINT)
    return first_ok & last_ok & ~text.contains("x") & ~text.contains("X")


def parse_number(c: Column | str) -> Column:
    """Text to double; anything that is not a plain number gives NULL.

    Fast path: Spark's own cast where it cannot differ (see above); everything
    else (Unicode white space, NaN, suffixes, junk) goes through the strict
    check, which accepts exactly :data:`NUMBER_PATTERN`.
    """
    text = _col(c)
    return F.coalesce(F.when(_plain(text), text.try_cast("double")), _strict_double(text))


def is_number(c: Column | str) -> Column:
    """True when the text parses as a plain number (NULL input gives NULL)."""
    return F.when(_col(c).isNotNull(), parse_number(c).isNotNull())


def parse_whole_number(c: Column | str) -> Column:
    """Text to bigint, truncating toward zero ('1.5e6' -> 1500000, '-1' -> -1).

    Integer text is cast exactly; decimal and exponent forms go through double.
    Values outside the bigint range give NULL.
    """
    text = _col(c)
    exact = F.when(_plain(text), text.try_cast("bigint"))
    return F.coalesce(exact, parse_number(text).try_cast("bigint"))
