"""Numeric expressions that return null for missing or invalid values instead of NaN, infinity or an error."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    count,
    floor,
    get,
    lit,
    nanvl,
    sort_array,
    try_divide,
    when,
)

# An ASCII decimal with optional sign and exponent, padded with spaces only. Possessive quantifiers
# prevent backtracking on long runs of digits.
_NUMERIC_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def finite(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    # Modulo infinity preserves finite numbers and maps the rest to NaN. Unlike CASE, it evaluates value only once.
    return nanvl(value % math.inf, lit(None))


def parse_number(text: Column) -> Column:
    """Parse a number such as ``-4``, ``.5`` or ``+1.2E3``. A plain cast would also accept ``12d`` and ``NaN``."""
    return finite(when(text.rlike(_NUMERIC_PATTERN), text).try_cast("double"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is zero."""
    return finite(try_divide(numerator, denominator))


def clip_upper(value: Column, upper_bound: float) -> Column:
    """Cap ``value`` at ``upper_bound``. Nulls are preserved, whereas ``least`` would return the bound."""
    return when(value > upper_bound, upper_bound).otherwise(value)


def zero_if_null(value: Column | str) -> Column:
    """Return ``value``, or zero if it is null."""
    return coalesce(value, lit(0))


def small_group_median(value: Column) -> Column:
    """Compute the exact median of a group known to fit in one task. Spark's ``median`` is slow on many groups."""
    sorted_values = sort_array(collect_list(value))
    last_index = count(value) - 1
    return (
        get(sorted_values, floor(last_index / 2).cast("int")) / 2
        + get(sorted_values, ceil(last_index / 2).cast("int")) / 2
    )
