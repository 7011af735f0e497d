"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Serialization format for timestamps: ISO 8601 with microseconds and a UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND})"


def _floor_micros(timestamp: str, unit_micros: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {unit_micros}))"


def truncate_to_utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_micros({_floor_micros(timestamp, MICROS_PER_HOUR)})"


def truncate_to_utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    epoch_days = (
        f"CAST({_floor_micros(timestamp, MICROS_PER_DAY)} DIV {MICROS_PER_DAY} AS int)"
    )
    return f"trunc(date_from_unix_date({epoch_days}), 'MONTH')"


def format_utc_timestamp(timestamp: str) -> str:
    """Format a timestamp as an ISO 8601 string in UTC."""
    timestamp_ntz = f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    return f"concat(replace(CAST({timestamp_ntz} AS string), ' ', 'T'), 'Z')"


def utc_date_literal(timestamp: datetime) -> str:
    """Return a datetime's UTC date as a SQL DATE literal."""
    return f"DATE '{timestamp.astimezone(UTC).date()}'"


def from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds from ``unix_micros`` to a UTC datetime, clamped to the years 2 to 9999."""
    if micros is None:
        return None
    epoch = datetime.fromtimestamp(0, UTC)
    min_offset = datetime(2, 1, 1, tzinfo=UTC) - epoch
    max_offset = datetime(9999, 12, 31, tzinfo=UTC) - epoch
    return epoch + min(max(timedelta(microseconds=micros), min_offset), max_offset)
