"""Date parsing and UTC timestamp truncation, independent of the session time zone."""


def parse_iso_date(text: str) -> str:
    """Parse a yyyy-MM-dd string; null for any other format or an invalid date."""
    return rf"if({text} RLIKE r'^(?!0000)\d{{4}}-\d\d-\d\d\z', try_cast({text} AS DATE), NULL)"


def utc_date(timestamp: str) -> str:
    """Return the timestamp's UTC date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_month(timestamp: str) -> str:
    """Return the first day of the timestamp's UTC month."""
    return f"trunc({utc_date(timestamp)}, 'month')"


def utc_floor(timestamp: str, seconds: int) -> str:
    """Round the timestamp down to a multiple of `seconds` since the Unix epoch."""
    return (
        f"timestamp_seconds(floor(unix_seconds({timestamp}) / {seconds}) * {seconds})"
    )


def utc_hour(timestamp: str) -> str:
    """Truncate the timestamp to the UTC hour."""
    return utc_floor(timestamp, 3600)
