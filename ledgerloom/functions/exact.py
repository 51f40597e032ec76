"""Exact integer arithmetic for comparisons that must not depend on rounding.

Real data can land exactly on a threshold such as "deviation under a tenth of the mean", where a
floating-point result would depend on row order. These comparisons are cross-multiplied using
38-digit integers instead. A product that overflows is null, which lets callers fall back to
floating point for sums above about 10^14.
"""

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, struct, try_divide, try_multiply

BIG_INTEGER_TYPE = "decimal(38,0)"
UNITS_PER_DOLLAR = 10_000
_MAX_BIG_INTEGER = Decimal("9" * 38)


def units(amount: Column) -> Column:
    """Convert an amount to an integer number of ten-thousandths."""
    return (amount * UNITS_PER_DOLLAR).cast(BIG_INTEGER_TYPE)


def product(*factors: Column | int) -> Column:
    """Multiply integers exactly, returning null on overflow."""
    return reduce(
        try_multiply, (lit(factor).cast(BIG_INTEGER_TYPE) for factor in factors)
    )


def square(amount: Column) -> Column:
    """Square ``units(amount)``, saturating on overflow. Aggregate the result with ``try_sum``."""
    amount_units = units(amount)
    return saturate_on_overflow(try_multiply(amount_units, amount_units))


def saturate_on_overflow(value: Column) -> Column:
    """Replace an overflow null with the maximum value so that sums do not silently skip it."""
    return coalesce(value, lit(_MAX_BIG_INTEGER))


def mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, rounding only once so equal means compare equal."""
    return try_divide(
        units(total).cast("double"), count.cast("double") * UNITS_PER_DOLLAR
    )


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that orders integer fractions by their exact value.

    The key holds the first 42 decimal places of the long division, enough to distinguish any two
    fractions with positive denominators under 10^20.
    """
    quotients = []
    for _ in range(2):
        remainder = pmod(numerator, denominator)
        quotients.append((numerator - remainder) / denominator)
        numerator = product(remainder, 10**18)
    return struct(*quotients, numerator / denominator)
