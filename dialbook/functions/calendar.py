"""Calendar expressions.

Month differences follow the classic months-between rule: whole months when
both dates share the day of month or both are month ends, otherwise whole
months plus the day difference over 31.  To keep rounding exact the
difference is carried as an integer count of 31sts of a month (``31 * months``)
and only divided at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from dialbook.functions.money import div_round_half_away

# Parts of the day by hour of the call: night 0-5, morning 6-11,
# afternoon 12-16, evening 17-23.
DAY_PARTS = (("night", 0, 5), ("morning", 6, 11), ("afternoon", 12, 16), ("evening", 17, 23))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def months_between_31sts(later, earlier) -> Column:
    """``31 * months(later, earlier)`` as an exact integer (long) for dates."""
    a, b = _col(later), _col(earlier)
    whole = (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))
    aligned = (F.dayofmonth(a) == F.dayofmonth(b)) | (
        (F.last_day(a) == a) & (F.last_day(b) == b))
    days = F.when(aligned, F.lit(0)).otherwise(F.dayofmonth(a) - F.dayofmonth(b))
    return (whole.cast("long") * 31 + days.cast("long"))


def whole_years(later, earlier) -> Column:
    """``floor(months(later, earlier) / 12)`` as an int (age in whole years)."""
    n = months_between_31sts(later, earlier)
    return ((n - F.pmod(n, F.lit(372))) / 372).cast("int")


def years_two_places(later, earlier) -> Column:
    """``months(later, earlier) / 12`` rounded half away from zero to 2 places."""
    n = months_between_31sts(later, earlier)
    hundredths = div_round_half_away(n * 100, F.lit(372))
    return (hundredths.cast("decimal(20,0)") / 100).cast("decimal(5,2)")


def _seconds_of_day(t: Column) -> Column:
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def period_months(later, earlier) -> Column:
    """Months between two timestamps, time of day included, to 2 places."""
    a, b = _col(later), _col(earlier)
    whole = (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))
    aligned = (F.dayofmonth(a) == F.dayofmonth(b)) | (
        (F.last_day(a) == F.to_date(a)) & (F.last_day(b) == F.to_date(b)))
    frac_seconds = ((F.dayofmonth(a) - F.dayofmonth(b)).cast("long") * 86400
                    + (_seconds_of_day(a) - _seconds_of_day(b)).cast("long"))
    seconds = whole.cast("long") * (31 * 86400) + F.when(aligned, F.lit(0)).otherwise(frac_seconds)
    hundredths = div_round_half_away(seconds * 100, F.lit(31 * 86400))
    return (hundredths.cast("decimal(22,0)") / 100).cast("decimal(10,2)")


def time_of_day(t) -> Column:
    h = F.hour(_col(t))
    expr = None
    for name, lo, hi in DAY_PARTS:
        cond = (h >= lo) & (h <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def month_name(t) -> Column:
    return F.date_format(_col(t), "MMMM")


def day_name(t) -> Column:
    return F.date_format(_col(t), "EEEE")


def first_of_month(t) -> Column:
    return F.trunc(F.to_date(_col(t)), "month")
