"""SQL expressions that parse typed values from untrusted text. Invalid input returns null instead of raising."""

import secrets

from safetylake.functions.sql import between, is_in, let, literal

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_INT_RANGE = (-(2**31), 2**31 - 1)
_NUMBER = r"\A\p{IsWhite_Space}*+([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+)\p{IsWhite_Space}*+\z"
_COMMON_CODES = tuple(map(str, range(-1, 10)))
_SHORT_INT = r"\A-?+\d{1,9}+\z"
_SHORT_DECIMAL = r"\A-?+\d{1,18}+(?:\.\d{1,18}+)?+\z"
_DAY_MONTH_YEAR = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
_HOUR_MINUTE = r"\A([01]?\d|2[0-3]):([0-5]?\d)\z"
_ISO_MINUTE = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"
_ISO_LOCAL = rf"\A{_ISO_MINUTE}\z"
_ISO_WITH_OFFSET = rf"\A({_ISO_MINUTE})(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
# The field name is random so that input text cannot forge the sentinel.
_SENTINEL_FIELD = f"guard_{secrets.token_hex(16)}"


def _extract_group(text: str, pattern: str, group: int = 1) -> str:
    return f"nullif(regexp_extract({text}, r'{pattern}', {group}), '')"


def has_visible_ascii_ends(text: str) -> str:
    """Check whether the text starts and ends with visible ASCII, a cheap way to rule out whitespace padding."""
    last_char = f"substr({text}, -1)"
    return (
        f"({text} >= '!' AND {text} < '~' AND {last_char} >= '!' AND {last_char} < '~')"
    )


def trim_whitespace(text: str) -> str:
    """Trim Unicode whitespace from both ends, with a fast path for text that starts and ends with visible ASCII."""
    return f"IF({has_visible_ascii_ends(text)}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def decimal_number(text: str) -> str:
    """Parse an ASCII decimal number as a double, allowing surrounding whitespace.

    Stricter than a cast, which also accepts 'NaN', '1d' and '0x1p3'. Values too large for a double
    overflow to infinity; see :func:`finite_or_null`.
    """
    return f"double({_extract_group(text, _NUMBER)})"


def finite_or_null(number: str) -> str:
    return f"IF(abs({number}) < double('inf'), {number}, NULL)"


def parse_finite_double(text: str) -> str:
    """Parse text as a finite double. Short, unpadded decimals cannot overflow, so they are cast directly."""
    fallback = let(decimal_number(text), "n", finite_or_null("n"))
    return f"IF({text} IS NULL OR {text} RLIKE r'{_SHORT_DECIMAL}', double({text}), {fallback})"


def _is_digits(text: str, max_digits: int) -> str:
    """Check for a short, digits-only string. Most integers qualify and can skip the much slower regex."""
    return f"({text} <> '' AND octet_length({text}) <= {max_digits} AND ltrim('0123456789', {text}) = '')"


def parse_int(text: str) -> str:
    """Parse text as an int if it is integral and in range: '3', ' 03' and '3.0' all return 3."""
    fallback = let(
        decimal_number(text),
        "n",
        f"IF(n = rint(n) AND {between('n', _INT_RANGE)}, int(n), NULL)",
    )
    can_cast = f"{is_in(text, _COMMON_CODES)} OR {text} RLIKE r'{_SHORT_INT}' OR {text} IS NULL"
    return f"IF({can_cast}, int({text}), {fallback})"


def parse_bigint(text: str) -> str:
    """Parse text as a bigint if it is integral and in range. Uses a decimal because a double would lose precision."""
    as_decimal = "try_cast(n AS DECIMAL(38, 19))"
    as_bigint = f"IF(double(n) % 1 = 0 AND {as_decimal} % 1 = 0, try_cast({as_decimal} AS BIGINT), NULL)"
    return f"IF({_is_digits(text, 18)}, bigint({text}), {let(_extract_group(text, _NUMBER), 'n', as_bigint)})"


def parse_dmy_date(text: str) -> str:
    """Parse a day/month/year date such as '7/3/2024' or '07/03/2024'."""
    day, year = (f"substring_index({text}, '/', {index})" for index in (1, -1))
    month = f"substring_index(substring_index({text}, '/', 2), '/', -1)"
    return f"IF({text} RLIKE r'{_DAY_MONTH_YEAR}', try_cast(concat({year}, '-', {month}, '-', {day}) AS DATE), NULL)"


def parse_hour(text: str) -> str:
    """Extract the hour from a valid 'hour:minute' string."""
    return f"IF({text} RLIKE r'{_HOUR_MINUTE}', int(substring_index({text}, ':', 1)), NULL)"


def parse_minute(text: str) -> str:
    """Extract the minute from a valid 'hour:minute' string."""
    return f"IF({text} RLIKE r'{_HOUR_MINUTE}', int(substring_index({text}, ':', -1)), NULL)"


def parse_local_timestamp(text: str) -> str:
    """Parse a string such as '2023-01-01T00:00' as a timestamp without time zone."""
    return f"IF({text} RLIKE r'{_ISO_LOCAL}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def parse_utc_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp with an offset as a TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    up_to_minute, seconds, offset = (
        _extract_group(text, _ISO_WITH_OFFSET, group) for group in (1, 2, 3)
    )
    instant = f"try_cast(concat({up_to_minute}, coalesce({seconds}, ':00'), {offset}) AS TIMESTAMP)"
    return f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def parse_json_object(text: str, schema: str) -> str:
    """The members of ``schema`` as a struct if ``text`` is exactly one complete JSON object, else null.

    ``from_json`` alone ignores text after the object, and returns part of one that is torn or malformed inside.
    So the syntax is checked first, with the text and then a guard in an array. The guard comes out as its second
    and last element only if the text is exactly one value, and the text cannot supply a guard of its own.
    """
    with_sentinel = f"""concat('[', {text}, ',{{"{_SENTINEL_FIELD}":true}}]')"""
    elements = f"from_json({with_sentinel}, 'ARRAY<STRUCT<{_SENTINEL_FIELD} BOOLEAN>>', {_STRICT_JSON})"
    is_single_object = let(
        elements,
        "e",
        f"size(e) = 2 AND get(e, 0) IS NOT NULL AND get(e, 1).{_SENTINEL_FIELD}",
    )
    return f"IF({is_single_object}, from_json({text}, {literal(schema)}, {_STRICT_JSON}), NULL)"
