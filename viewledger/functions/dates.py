"""Date and time arithmetic in UTC."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAILY_RUN_TIME = time(14, tzinfo=UTC)
RECENT_DAYS = 30


def scheduled_time(run_date: date) -> datetime:
    """Return the scheduled time of the daily run, which is the default timestamp for its audit columns."""
    return datetime.combine(run_date, DAILY_RUN_TIME)


def midnight(day: date) -> datetime:
    """Return the start of `day` in UTC."""
    return datetime.combine(day, time(tzinfo=UTC))


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a SQL timestamp literal. Naive datetimes are treated as UTC."""
    return f"TIMESTAMP '{(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)).isoformat()}'"


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_hour(timestamp: str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return F.expr(f"int(pmod(unix_seconds({timestamp}), 86400) div 3600)")


def is_recent(timestamp: str, run_date: date) -> Column:
    """Check whether a timestamp is strictly after midnight UTC 30 days before the run date."""
    return F.expr(
        f"{timestamp} > {timestamp_literal(midnight(run_date - timedelta(RECENT_DAYS)))}"
    )


def completed_years(start: str, end: date) -> Column:
    """Return the whole years from `start` to `end`, truncated towards zero.

    In non-leap years, the anniversary of 29 February is 1 March.
    """
    return F.expr(
        f"int(({end:%Y%m%d} - (year({start}) * 10000 + month({start}) * 100 + day({start}))) div 10000)"
    )
