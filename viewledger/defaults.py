"""Default dates for the built-in queries."""

from datetime import date

LATEST_LOADED_DATE = date(2026, 2, 28)
STAGED_DATE = date(2026, 3, 1)
FETCHED_DATE = date(2026, 3, 8)
