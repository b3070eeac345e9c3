"""Report text for headline figures.

``format_number`` formats with Java's DecimalFormat, which rounds to the
nearest value from the double's exact binary value (ties to even), so 1.005
(stored just below) prints as 1.00. Grouping commas are removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed2(x) -> Column:
    """The number with two decimals, '.' as decimal mark and no grouping; NULL stays NULL."""
    return F.regexp_replace(F.format_number(_col(x), 2), ",", "")


def percent_text(fraction) -> Column:
    """A fraction as a percentage with two decimals: 0.1234 -> '12.34%'."""
    f = _col(fraction)
    return F.when(f.isNotNull(), F.concat(fixed2(f * 100.0), F.lit("%")))


def currency_text(amount, symbol: str = "R$") -> Column:
    """An amount as currency text: 1234.5 -> 'R$1234.50', -3 -> 'R$-3.00'."""
    a = _col(amount)
    return F.when(a.isNotNull(), F.concat(F.lit(symbol), fixed2(a)))


def verdict_text(viable) -> Column:
    """'viable' or 'not viable' from a boolean; NULL stays NULL."""
    v = _col(viable)
    return F.when(v, F.lit("viable")).when(~v, F.lit("not viable"))
