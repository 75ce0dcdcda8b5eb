"""Date and timestamp expressions in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

MICROS_PER_HOUR = 3_600_000_000
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def timestamp_literal(value: datetime) -> str:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = value if value.tzinfo else value.replace(tzinfo=UTC)
    return f"timestamp_micros({(aware_dt - _EPOCH) // timedelta(microseconds=1)})"


def day(value: date) -> str:
    """Return a date literal."""
    return f"DATE '{value.isoformat()}'"


def start_of_day(value: date) -> str:
    """Return a timestamp literal for 00:00 UTC on the given date."""
    return timestamp_literal(datetime(value.year, value.month, value.day, tzinfo=UTC))


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def utc_week(timestamp: str) -> str:
    """Return the Monday of a timestamp's UTC week."""
    return f"trunc({utc_date(timestamp)}, 'week')"
