"""Reporting dates for the 2025 year-end close."""

from datetime import date

from shopstrata.functions.dates import month_ends

YEAR_END = date(2025, 12, 31)
PREVIOUS_YEAR_END = date(2024, 12, 31)
THIRD_QUARTER_END = date(2025, 9, 30)
NOVEMBER_END = date(2025, 11, 30)
# End of the month covered by the unvalidated batches and the change log.
JANUARY_END = date(2026, 1, 31)

MONTH_ENDS = month_ends(YEAR_END.year)
DASHBOARD_DATES = (NOVEMBER_END, YEAR_END)
JANUARY_DELIVERY = f"{JANUARY_END:%Y-%m}"
