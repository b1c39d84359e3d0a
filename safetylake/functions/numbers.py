"""SQL expressions for rounding, ratios and number formatting."""


def round_half_even(value: str, scale: int) -> str:
    """Round half to even at ``scale`` decimal places by scaling the value. Never returns negative zero."""
    return f"(rint(({value}) * 1e{scale}) / 1e{scale} + 0D)"


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or null if the denominator is zero or null."""
    return f"try_divide(double({numerator}), {denominator})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def percent(numerator: str, denominator: str, scale: int) -> str:
    return round_half_even(ratio(f"100 * ({numerator})", denominator), scale)


def format_decimal(value: str) -> str:
    """Format a double as its shortest fixed-point string with at least one decimal place, such as '0.00001'."""
    # Spark formats very large and small doubles in scientific notation, sometimes with more digits than needed.
    candidates = ", ".join(
        f"format_string('%.{precision}e', abs({value}))" for precision in (14, 15, 16)
    )
    scientific = (
        f"slice(filter(array({candidates}), s -> double(s) = abs({value})), 1, 1)"
    )
    digits = "rtrim('0', replace(substring_index(s, 'e', 1), '.'))"
    point_position = "(int(substring_index(s, 'e', -1)) + 1)"
    fixed_point = f"""CASE
        WHEN {point_position} <= 0 THEN concat('0.', repeat('0', -{point_position}), {digits})
        WHEN {point_position} >= length({digits}) THEN concat(rpad({digits}, {point_position}, '0'), '.0')
        ELSE overlay({digits}, '.', {point_position} + 1, 0) END"""
    formatted = f"concat(IF({value} < 0, '-', ''), transform({scientific}, s -> {fixed_point})[0])"
    return f"IF(contains(string({value}), 'E'), {formatted}, string({value}))"
