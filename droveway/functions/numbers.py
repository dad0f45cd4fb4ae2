"""Parse codes, identifiers, head counts and coordinates from manually entered or spreadsheet-exported strings."""

from droveway.functions.sql import literal, matches
from droveway.functions.text import is_blank, trim

_SHORT_INTEGER_PATTERN = r"^[0-9]{1,18}\z"
_THOUSANDS_SEPARATORS = " '\N{NO-BREAK SPACE}"

# Spark's casts also accept `12d`, `0x1p3` and `inf`, so validate strings against this pattern before casting.
_NUMBER_PATTERN = (
    r"(?U)^\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)

# Suffixes that an integer gains after a round trip through a floating-point column.
_FLOAT_SUFFIX_PATTERN = r"(?U)(?:\.0|[eE][+-]?[0-9]++)\s*+\z"

# Matches numbers whose plain decimal form would have a million or more leading zeros.
_EXTREME_EXPONENT_PATTERN = r"^[^1-9eE]*+[1-9][^eE]*+[eE]-0*+[0-9]{7}"


def parse_integer_code(value: str) -> str:
    """Parse a number as a bigint, truncating toward zero; null if non-numeric or its magnitude is 1e18 or more."""
    number = f"regexp_extract({value}, {literal(_NUMBER_PATTERN)})"
    magnitude = f"abs(try_cast({number} AS DOUBLE))"
    # Digits this far after a significant digit are fractional. Zero them so the cast cannot round up a run of nines.
    truncated = f"regexp_replace({number}, '(?<=[1-9][0-9.]{{19,20}})[0-9]', '0')"
    return f"""CASE WHEN {matches(value, _SHORT_INTEGER_PATTERN)} THEN try_cast({value} AS BIGINT)
                    WHEN NOT {matches(value, _NUMBER_PATTERN)} THEN NULL
                    WHEN {magnitude} < 1 THEN 0L
                    WHEN {magnitude} <= 1e18 THEN bigint(try_cast({truncated} AS DECIMAL(38, 20))) END"""


def is_number(value: str) -> str:
    """Check whether the value is a number in decimal or scientific notation with a magnitude below 1e18."""
    return f"({parse_integer_code(value)} IS NOT NULL)"


def clean_id(value: str) -> str:
    """Restore an identifier altered by type inference: `123.0` and `1.23E+02` become `123`; blanks become null.

    Other values are only trimmed, which preserves leading zeros and letter case. Numbers such as `1e-9999999` are
    also left unexpanded, because their plain decimal form could exhaust memory.
    """
    return f"""CASE WHEN {matches(value, _SHORT_INTEGER_PATTERN)} THEN {value}
                    WHEN {is_blank(value)} THEN NULL
                    WHEN {matches(value, _FLOAT_SUFFIX_PATTERN)} AND {is_number(value)} AND NOT {matches(value, _EXTREME_EXPONENT_PATTERN)}
                    THEN {_to_plain_decimal(value)}
                    ELSE {trim(value)} END"""


def _to_plain_decimal(number: str) -> str:
    """Convert a number to its shortest plain decimal form, using string operations to avoid precision loss."""
    digits = f"regexp_replace({number}, '[eE].*|[^0-9]', '')"
    integer_length = f"length(regexp_extract({number}, '^[^0-9.]*([0-9]*)'))"
    # Ignore the exponent when the mantissa is zero: it can be arbitrarily large and does not affect the value.
    exponent = f"try_cast(regexp_extract({number}, '^[^1-9eE]*+[1-9][^eE]*+[eE]([+-]?[0-9]+)') AS INT)"
    point_position = f"({integer_length} + coalesce({exponent}, 0))"
    expanded = f"""concat(IF({matches(number, '^[^0-9]*-')}, '-0', '0'), rpad({digits}, {point_position}, '0'),
                         '.', repeat('0', -{point_position}), substring({digits}, greatest({point_position}, 0) + 1))"""
    negative_zero_sign = r"^-(?=[0.]*\z)"
    leading_zeros = r"(?<![0-9.])0+(?=[0-9])"
    trailing_zeros = r"\.?0*\z"
    return f"regexp_replace({expanded}, {literal(f'{negative_zero_sign}|{leading_zeros}|{trailing_zeros}')}, '')"


def parse_coordinate(value: str) -> str:
    """Parse a double with either decimal separator and optional digit grouping: `1.234,56`, `1,234.56`, `1'234.56`."""
    stripped = f"translate({value}, {literal(_THOUSANDS_SEPARATORS)}, '')"
    has_decimal_comma = matches(value, r",[^.]*+\z")
    normalized = f"IF({has_decimal_comma}, translate({stripped}, ',.', '.'), replace({stripped}, ',', ''))"
    number = (
        f"try_cast(regexp_extract({normalized}, {literal(_NUMBER_PATTERN)}) AS DOUBLE)"
    )
    # Relax the limit for a leading nine: a long run of nines is below 1e18 but rounds up to it as a double.
    limit = f"IF({matches(value, '^[^1-9]*+9')}, 2e18, 1e18)"
    return f"IF(abs({number}) < {limit}, {number}, NULL)"


def is_finite(value: str) -> str:
    """Check that a double is not null, NaN or infinite."""
    return f"coalesce(abs({value}) < double('inf'), false)"
