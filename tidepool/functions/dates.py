"""Date parsing and calendar labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted sale date layouts, tried in order.
SALE_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd")


def parse_date(c: Column, formats: Sequence[str] = SALE_DATE_FORMATS) -> Column:
    """Parse text to a date by the first format that reads; anything else is null."""
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def month_label(d: Column) -> Column:
    """English calendar month name of a date, 'January' to 'December'."""
    return F.date_format(d, "MMMM")


def month_year(d: Column) -> Column:
    """'MM/YYYY' with a leading zero."""
    return F.date_format(d, "MM/yyyy")
