"""Column expressions shared by the load jobs and the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from tallybook.functions.dates import long_date, month_day_year, spelled_date, utc_date
from tallybook.functions.money import amount, mean_to_cent, money_text, plain_price
from tallybook.functions.text import blank_to_null, folded, is_blank, matches_text

__all__ = [
    "amount",
    "blank_to_null",
    "folded",
    "is_blank",
    "long_date",
    "matches_text",
    "mean_to_cent",
    "money_text",
    "month_day_year",
    "plain_price",
    "spelled_date",
    "utc_date",
]
