"""Numeric parsing, safe arithmetic and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+(?=(?:\.0)?\z)"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def _remove_commas(text: Column) -> Column:
    return F.replace(text, F.lit(","))


def whole_number(text: Column) -> Column:
    """Parse a 32-bit integer, ignoring commas and a trailing ``.0``. Return null for invalid input."""
    return F.regexp_substr(_remove_commas(text), F.lit(INTEGER_PATTERN)).try_cast("int")


def decimal_number(text: Column) -> Column:
    """Parse a finite double, ignoring commas. Return null, never 0, for invalid input."""
    cleaned = _remove_commas(text)
    return F.when(
        cleaned.rlike(DECIMAL_PATTERN), finite_or_null(cleaned.try_cast("double"))
    )


def keep_digits_and_dots(text: Column) -> Column:
    """Remove all characters except ASCII digits and dots. Null becomes an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[^0-9.]+", "")


def scrubbed_count(text: Column) -> Column:
    """Parse a manually entered count for display on the dashboard.

    Only digits and dots are kept, so signs and exponents are lost. Returns 0 if the cleaned string is
    empty and null if it is not a valid number. Never use this for model fitting: missing counts become zeros.
    """
    return F.coalesce(
        F.nullif(keep_digits_and_dots(text), F.lit("")), F.lit("0")
    ).try_cast("double")


def is_finite(value: Column) -> Column:
    """Check whether the value is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.when(is_finite(value), value).otherwise(0.0)


def at_least_zero(value: Column) -> Column:
    """Clamp negative values to 0. Null and NaN pass through."""
    return F.when(value < 0, 0.0).otherwise(value)


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)


def percent_change(new: Column, old: Column) -> Column:
    """Return the percent change from ``old`` to ``new``: null if either is null, otherwise 0 if ``old`` is 0."""
    return F.when(new.isNotNull() & (old == 0), 0.0).otherwise(
        percent_of(new - old, old)
    )


def thousands_text(value: Column) -> Column:
    """Format a number with thousands separators, e.g. ``1,234,568``, rounding half to even."""
    return F.format_number(value, 0)


def percent_text(value: Column) -> Column:
    """Format a percentage to one decimal place, e.g. ``-1234.5%``, rounding half to even."""
    return F.concat(_remove_commas(F.format_number(value, 1)), F.lit("%"))
