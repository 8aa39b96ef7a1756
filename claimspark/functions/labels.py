"""Formatting for identifiers and display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display styles as (prefix, divisor, java.text.DecimalFormat pattern, suffix).
NUMBER_STYLES = {
    "short_percent": ("", 1, "0.0", "%"),  # 12.5%
    "percent": ("", 1, "0.0#", "%"),  # 12.5% or 12.53%
    "dollars": ("$", 1, "#,##0", ""),  # $68,123
    "thousands": ("$", 1000, "0", "K"),  # $68K
    "millions": (
        "$",
        1,
        "0.0#",
        "M",
    ),  # $10.43M, from a value that is already in millions
}


def format_id(prefix: str, ordinal: Column, width: int) -> Column:
    """Append the ordinal to the prefix, zero-padded to ``width`` digits and never truncated."""
    digits = ordinal.cast("string")
    return F.concat(
        F.lit(prefix), F.repeat(F.lit("0"), width - F.length(digits)), digits
    )


def format_label(template: str, *values: Column) -> Column:
    """Substitute the values for the template's ``{}`` placeholders; null if any value is null."""
    prefix, *segments = template.split("{}")
    parts = [F.lit(prefix)]
    for value, segment in zip(values, segments, strict=True):
        parts += [value.cast("string"), F.lit(segment)]
    return F.concat(*parts)


def format_measure(value: str, style: str) -> Column:
    """Format a numeric column in one of ``NUMBER_STYLES``. Exact ties round half to even."""
    prefix, divisor, pattern, suffix = NUMBER_STYLES[style]
    return F.expr(
        f"'{prefix}' || format_number(({value}) / {divisor}, '{pattern}') || '{suffix}'"
    )
