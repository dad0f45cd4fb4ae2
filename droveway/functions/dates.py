"""Date parsing for permit fields and feed strings, and year extraction from file names."""

from droveway.functions.sql import literal, matches
from droveway.functions.text import trim

_YEAR_FIRST_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def _parse_iso_date(value: str) -> str:
    return f"IF({matches(value, _YEAR_FIRST_PATTERN)}, try_cast({value} AS DATE), NULL)"


def date_from_parts(year: str, month: str, day: str) -> str:
    """Build a date from a four-digit year, a month and a day; null if the date is invalid."""
    return _parse_iso_date(
        f"concat({trim(year)}, '-', {trim(month)}, '-', {trim(day)})"
    )


def date_from_text(value: str) -> str:
    """Parse a date in year-month-day or day/month/year format; null for any other input."""
    return _parse_iso_date(
        f"regexp_replace({trim(value)}, {literal(_DAY_FIRST_PATTERN)}, '$3-$2-$1')"
    )


def file_year(file_name: str) -> str:
    """Extract the first 20xx year from a file name as a string, or `unknown` if there is none."""
    return f"coalesce(regexp_substr({file_name}, '20[0-9]{{2}}'), 'unknown')"
