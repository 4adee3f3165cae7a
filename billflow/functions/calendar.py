"""Calendar rules of the billing queries.

A consumption period rarely lines up with a calendar month, so the billing
queries attribute each period to one month: the month of its start or the
month of its end, whichever side holds more of the period.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_left(start: Column) -> Column:
    """Day of month of ``last_day(start) - day(start)`` days.

    For most dates this is the number of days left in the start month. When
    ``start`` is itself the last day, the subtraction lands in the previous
    month and the result is 28 to 31, which the attribution rule keeps on
    purpose (31 January to 29 February belongs to January).
    """
    return F.dayofmonth(F.date_sub(F.last_day(start), F.dayofmonth(start)))


def attributed_date(start: Column, end: Column) -> Column:
    """The start date or the end date, whichever month the period belongs to.

    The end month wins only when its day of month exceeds ``days_left(start)``;
    a tie or a NULL end keeps the start month, and a NULL start gives NULL.
    A month strictly between start and end is never chosen.
    """
    return F.when(days_left(start) < F.dayofmonth(end), end).otherwise(start)


def attribution_month(start: Column, end: Column) -> tuple[Column, Column]:
    """(year, month) of the attributed month as two integer columns."""
    chosen = attributed_date(start, end)
    return F.year(chosen), F.month(chosen)


def shift_month(yr: Column, mth: Column, months: int = -2) -> tuple[Column, Column]:
    """(year, month) moved by ``months`` calendar months, rolling the year.

    With the default of two months back, January gives November and
    February gives December of the previous year.
    """
    shifted = F.add_months(F.make_date(yr, mth, F.lit(1)), months)
    return F.year(shifted), F.month(shifted)
