"""SQL fragments for exact arithmetic on stored prices and for display formatting."""

from quotelake.schemas import PRICE_TYPE

TICKS_PER_UNIT = 10_000


def to_ticks(price: str) -> str:
    """Convert a stored price to integer ticks (ten-thousandths) for fast, exact sums and comparisons."""
    return f"CAST(rint(CAST({price} AS DOUBLE) * {TICKS_PER_UNIT}) AS BIGINT)"


def from_ticks(ticks: str) -> str:
    """Convert integer ticks (ten-thousandths) back to a stored price."""
    return f"CAST(CAST({ticks} AS DECIMAL(12,0)) / {TICKS_PER_UNIT} AS {PRICE_TYPE})"


def relative_change(price: str, base: str) -> str:
    """Compute `price / base - 1` as a double. Equal ratios always produce the same double."""
    return f"({to_ticks(price)} / {to_ticks(base)} - 1)"


def exact_ratio(price: str, base: str) -> str:
    """Compute `price / base` as a sort key that ties only for exactly equal ratios.

    Distinct ratios of 12-digit prices differ by at least 1e-24, and the result has a scale of 25.
    """
    return f"(CAST({price} AS DECIMAL(20,12)) / {base})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two values, returning null unless the denominator is positive."""
    return f"CASE WHEN {denominator} > 0 THEN {numerator} / {denominator} END"


def format_price(price: str) -> str:
    """Format a price as `$12345.50`: its nearest double rounded half-even to cents, with no commas.

    Only half-cent ties and signed zero need the double; other prices use the much faster cast.
    """
    formatted_double = f"replace(format_number(CAST({price} AS DOUBLE), 2), ',')"
    use_fast_path = f"{price} >= 0 AND {to_ticks(price)} % 100 != 50"
    return f"concat('$', if({use_fast_path}, CAST(round({price}, 2) AS STRING), {formatted_double}))"


def format_count(count: str) -> str:
    """Format a count with thousands separators, e.g. `1,234,567`."""
    return f"format_number({count}, 0)"


def format_amount(amount: str) -> str:
    """Format an amount as `$1,200,000`, or as `$N/A` if it is null or zero."""
    return f"concat('$', CASE WHEN {amount} != 0 THEN {format_count(amount)} ELSE 'N/A' END)"
