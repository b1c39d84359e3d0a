"""Calendar arithmetic on DATE and TIMESTAMP_NTZ values, independent of the session time zone."""

from safetylake.functions.sql import nth

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
# Meteorological seasons: three months each, starting in December.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")


def date_key(date: str) -> str:
    """Convert a date to an integer key in yyyymmdd format."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def weekday_number(date: str) -> str:
    """Return the ISO weekday number (Monday = 1, Sunday = 7)."""
    return f"(weekday({date}) + 1)"


def weekday_name(date: str) -> str:
    return nth(weekday_number(date), WEEKDAYS)


def season(date: str) -> str:
    return nth(f"int(month({date}) % 12 DIV 3) + 1", SEASONS)


def at_clock_time(date: str, hour: str, minute: str = "0") -> str:
    return (
        f"timestampadd(MINUTE, {hour} * 60 + {minute}, CAST({date} AS TIMESTAMP_NTZ))"
    )


def hour_start(timestamp: str) -> str:
    return at_clock_time(f"date({timestamp})", f"hour({timestamp})")


def week_start(timestamp: str) -> str:
    """Return the date of the Monday that starts the timestamp's week."""
    return f"date_sub(date({timestamp}), weekday(date({timestamp})))"


def month_start(timestamp: str) -> str:
    return f"trunc(date({timestamp}), 'MONTH')"
