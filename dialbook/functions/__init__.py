"""Column expressions shared by the jobs; all are built-in Spark functions."""

from dialbook.functions.calendar import (
    day_name, first_of_month, month_name, months_between_31sts, period_months,
    time_of_day, whole_years, years_two_places,
)
from dialbook.functions.hashing import md5_bucket
from dialbook.functions.keys import key_text
from dialbook.functions.money import (
    cents, div_round_half_away, exact_mean, price_call,
)

__all__ = [
    "day_name", "first_of_month", "month_name", "months_between_31sts",
    "period_months", "time_of_day", "whole_years", "years_two_places",
    "md5_bucket", "key_text", "cents", "div_round_half_away", "exact_mean",
    "price_call",
]
