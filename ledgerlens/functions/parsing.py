"""Lenient parsing of text columns: dates, whole numbers and decimals.

Every parser returns NULL for text it cannot read instead of failing the job,
which matters for exports where a small share of values is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted in exports, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "M/d/yy")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(c, formats=DATE_FORMATS) -> Column:
    """First layout that parses; impossible dates, ``NA`` and blanks are NULL."""
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def iso_date(c) -> Column:
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def whole_number(c) -> Column:
    """Integer text to ``bigint``; ``'123.0'`` gives 123, fractions and junk NULL."""
    d = _col(c).try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), F.floor(d).try_cast("bigint"))


def number(c) -> Column:
    """Numeric text to ``double``; anything else (such as ``'.'``) is NULL.

    Non-finite spellings (``NaN``, ``Infinity``) are also NULL, so statistics
    never see them.
    """
    v = _col(c).try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)
