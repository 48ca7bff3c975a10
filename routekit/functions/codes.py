"""Normalisation of codes and text times."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A date-time as the operational database writes it: 'YYYY-MM-DD HH:MM:SS',
# optionally followed by a fraction of a second.
DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Without surrounding white space: blanks, tabs and line ends."""
    return F.trim(_col(c), F.lit(" \t\n\x0b\x0c\r"))


def norm(c) -> Column:
    """Trim surrounding white space and lower-case, for comparing codes."""
    return F.lower(trimmed(c))


def code(c) -> Column:
    """Trim surrounding white space and lower-case; empty text becomes NULL."""
    v = norm(c)
    return F.when(v != "", v)


def hub_norm(c) -> Column:
    """Hub codes compare trimmed and upper-cased."""
    return F.upper(trimmed(c))


def hub_code(c) -> Column:
    """Hub code trimmed and upper-cased; empty text becomes NULL."""
    v = hub_norm(c)
    return F.when(v != "", v)


def parse_datetime_text(c) -> Column:
    """A real date-time written as DATETIME_TEXT, else NULL (zero dates included)."""
    c = _col(c)
    return F.when(c.rlike(DATETIME_TEXT), c.try_cast("timestamp_ntz"))
