"""Display formatting for dashboard cards and tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c: Column | str) -> Column:
    """'$' + value with comma thousands and two decimals ('$1,234.50', '$-3.00').

    format_number rounds half-even on the exact binary value, as Python's
    '{:,.2f}' does; NULL stays NULL.
    """
    return F.concat(F.lit("$"), F.format_number(_col(c), 2))


def percent_text(c: Column | str) -> Column:
    """Value with two decimals and no grouping, followed by '%' ('1.23%')."""
    return F.concat(F.regexp_replace(F.format_number(_col(c), 2), ",", ""), F.lit("%"))
