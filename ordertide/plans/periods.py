"""The default reporting period for queries."""

from datetime import date, timedelta

FIRST_DAY = date(2025, 1, 6)
REPORT_DAY = date(2025, 7, 6)

# Holdout start dates: models train on earlier days and are evaluated on the rest of the period.
LAST_TWO_WEEKS_START = REPORT_DAY - timedelta(days=13)
LAST_FOUR_WEEKS_START = REPORT_DAY - timedelta(days=27)
