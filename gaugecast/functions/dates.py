"""Date and time expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"


def date_literal(day: date) -> str:
    """Return a DATE literal."""
    return f"DATE'{day.isoformat()}'"


def as_utc(ts: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def timestamp_literal(ts: datetime) -> str:
    """Return a TIMESTAMP literal."""
    return f"TIMESTAMP'{as_utc(ts).isoformat()}'"


def in_date_range(day: str, start: date | None, end: date | None) -> str:
    """Check whether a date is within an inclusive range. ``None`` leaves that side unbounded."""
    conditions = [
        f"{day} {op} {date_literal(bound)}"
        for op, bound in ((">=", start), ("<=", end))
        if bound
    ]
    return f"({' AND '.join(conditions) or 'true'})"


def parse_strict_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format, returning null for invalid input."""
    return rf"if({text} RLIKE r'\A{_DATE_PATTERN}\z', try_cast({text} AS DATE), NULL)"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset and returning null for invalid input.

    Also accepts the basic format (no separators) and a comma before fractional seconds.
    """
    normalized = rf"regexp_replace({text}, r'\A(\d{{4}})(\d\d)(\d\d)T(\d\d)(\d\d)', '$1-$2-$3T$4:$5')"
    normalized = rf"replace(regexp_replace({normalized}, r'(T\d\d:\d\d)(\d\d)', '$1:$2'), ',', '.')"
    return f"coalesce({_parse_extended_timestamp(text)}, {_parse_extended_timestamp(normalized)})"


def _parse_extended_timestamp(text: str) -> str:
    well_formed = rf"{text} RLIKE r'\A{_DATE_PATTERN}[T ]\d\d:\d\d(:\d\d(\.\d+)?)?{_OFFSET_PATTERN}?\z'"
    with_seconds = f"if(substr({text}, 17, 1) = ':', {text}, left({text}, 16) || ':00' || substr({text}, 17))"
    default_offset = f"if(substr({text}, 17) RLIKE '[Z+-]', '', 'Z')"
    return f"if({well_formed}, try_cast({with_seconds} || {default_offset} AS TIMESTAMP), NULL)"


def utc_date(ts: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({ts}) / 86400)))"


def utc_hour(ts: str) -> str:
    """Truncate a timestamp to the hour in UTC."""
    return f"timestamp_seconds(floor(unix_seconds({ts}) / 3600) * 3600)"


def age_in_days(start_ts: str, end_ts: str) -> str:
    """Return the elapsed time in 86,400-second days, rounded to two decimals, or null if either input is null."""
    return f"bround((unix_micros({end_ts}) - unix_micros({start_ts})) / 86400e6, 2)"


def in_seasonal_reference(
    day: str, start: str, end: str, pad_days: int, lookback_years: int
) -> str:
    """Check whether a date is before the window ``start``..``end``, within the lookback and in the same season.

    The season is the window's day-of-year range, padded on both sides, modulo 365. The range is contiguous, so the
    check uses modular arithmetic instead of a join against a list of days. Day 366 is always excluded.
    """
    season_span = f"(year({end}) - year({start})) * 365 + dayofyear({end}) - dayofyear({start}) + {2 * pad_days}"
    in_lookback = (
        f"{day} >= add_months({start}, {-12 * lookback_years})"
        if lookback_years
        else "true"
    )
    in_season = f"pmod(dayofyear({day}) - dayofyear({start}) + {pad_days}, 365) <= {season_span}"
    return f"({day} < {start} AND {in_lookback} AND dayofyear({day}) < 366 AND {in_season})"
