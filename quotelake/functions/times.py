"""UTC calendar arithmetic, as SQL fragments that don't depend on the session's time zone."""

from datetime import UTC, datetime

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def start_of_day(dt: datetime) -> datetime:
    """Truncate a datetime to midnight UTC."""
    return as_utc(dt).replace(hour=0, minute=0, second=0, microsecond=0)


def timestamp_literal(dt: datetime) -> str:
    """Format a datetime as a SQL timestamp literal."""
    return f"TIMESTAMP_LTZ '{as_utc(dt).isoformat()}'"


def time_bucket(timestamp: str, bucket_micros: int) -> str:
    """Return a timestamp's bucket index: its Unix microseconds floor-divided by `bucket_micros`."""
    epoch_micros = f"unix_micros({timestamp})"
    return f"(({epoch_micros} - pmod({epoch_micros}, {bucket_micros})) DIV {bucket_micros})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST({time_bucket(timestamp, MICROS_PER_DAY)} AS INT))"


def utc_month(timestamp: str) -> str:
    """Return the UTC month of a timestamp as yyyy-MM."""
    return f"left(CAST({utc_date(timestamp)} AS STRING), 7)"
