"""Strict casts for vendor strings, as SQL fragments that return null instead of failing.

Spark's built-in casts accept invalid input (`2020-3-4`, `NaN`, non-ASCII digits) and reject valid
input (`12.0` as an integer), so each cast validates the format first.
"""

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_MANTISSA_PATTERN = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)"
_NUMBER_PATTERN = rf"^ *+{_MANTISSA_PATTERN}(?:[eE][-+]?+\d++)?+ *+\z"
_PLAIN_NUMBER_PATTERN = rf"^{_MANTISSA_PATTERN}\z"
_INTEGER_PATTERN = r"^ *+[-+]?+\d++(?:\.0++)?+ *+\z"


def parse_iso_date(text: str) -> str:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return (
        f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN try_cast({text} AS DATE) END"
    )


def is_number(text: str) -> str:
    """Check whether the string is a finite decimal number of any size, with an optional exponent."""
    return f"({text} RLIKE r'{_NUMBER_PATTERN}')"


def parse_decimal(text: str) -> str:
    """Parse a DECIMAL(38,18), returning null for magnitudes of 1e20 or more.

    The magnitude is checked first, since the cast would expand an exponent such as e-999999999.
    """
    as_decimal = f"try_cast({text} AS DECIMAL(38,18))"
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return f"""CASE WHEN {text} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN {as_decimal}
                    WHEN {is_number(text)}
                        THEN CASE WHEN {magnitude} < 1e-19 THEN 0 WHEN {magnitude} <= 1e20 THEN {as_decimal} END
               END"""


def is_integer(text: str) -> str:
    """Check whether the string is an integer of any length, allowing a sign and a zero fractional part."""
    return f"({text} RLIKE r'{_INTEGER_PATTERN}')"


def parse_integer(text: str) -> str:
    """Parse a BIGINT, returning null on overflow."""
    integer_part = f"substring_index({text}, '.', 1)"
    return f"CASE WHEN {is_integer(text)} THEN try_cast({integer_part} AS BIGINT) END"
