"""UTC calendar arithmetic as SQL expressions that don't depend on the session's time zone."""

from datetime import date

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(timestamp: str, period_micros: int) -> str:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    return f"((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period_micros})) div {period_micros})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_number(timestamp, MICROS_PER_DAY)}))"


def week_start(timestamp: str) -> str:
    """Return the Monday that starts a timestamp's UTC week."""
    return f"trunc({utc_date(timestamp)}, 'week')"


def month_start(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_date(timestamp)}, 'month')"


def utc_midnight(day: date) -> str:
    """Return a timestamp literal for the start of a UTC day."""
    return f"TIMESTAMP '{day.isoformat()} 00:00:00Z'"


def within_days(timestamp: str, start: date, end: date) -> str:
    """Return a predicate for a timestamp whose UTC date is between `start` (inclusive) and `end` (exclusive)."""
    return (
        f"({timestamp} >= {utc_midnight(start)} AND {timestamp} < {utc_midnight(end)})"
    )


def hours_between(start: str, end: str) -> str:
    """Return the fractional hours elapsed from `start` to `end`."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_HOUR}D)"
