"""Lenient parsing, rounding and formatting of numbers."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    array_repeat,
    call_function,
    concat,
    floor,
    format_number,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    lpad,
    ltrim,
    nanvl,
    overlay,
    regexp_replace,
    repeat,
    replace,
    reverse,
    rint,
    sequence,
    substring_index,
    transform,
    try_divide,
    when,
    zeroifnull,
)

# Stricter than Spark's cast, which also accepts strings such as "3d", "0x1p2" and "NaN".
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def to_number(value: Column) -> Column:
    """Parse ``value`` as a finite double, returning null for anything else."""
    text = value.cast("string")
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    # Modulo infinity preserves finite values and turns an overflow such as 1e999 into NaN,
    # without parsing the string a second time.
    return nanvl(number % float("inf"), lit(None))


def round_half_even(number: Column, decimals: int) -> Column:
    """Round half to even by scaling, rounding and scaling back, matching NumPy."""
    scale = 10**decimals
    return rint(number * scale) / scale


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``, or null if ``whole`` is zero."""
    return try_divide(part, whole) * 100


def whole_part(number: Column) -> Column:
    """Truncate ``number`` toward zero, keeping it a double to avoid integer overflow."""
    return number - number % 1


def whole_digits(whole: Column) -> Column:
    """Format an integer-valued double of any magnitude as its exact decimal digits."""
    large_text = concat(
        when(whole < 0, "-").otherwise(""), _format_large_double(F.abs(whole))
    )
    return when(F.abs(whole) >= 2.0**63, large_text).otherwise(
        whole.cast("long").cast("string")
    )


def one_decimal(number: Column) -> Column:
    """Format with one decimal place, rounding the exact binary value: 0.35 becomes ``0.3``."""
    is_large_integer = F.abs(number).between(2.0**53, sys.float_info.max)
    rounded = replace(format_number(number, 1), lit(","))
    return when(is_large_integer, concat(whole_digits(number), lit(".0"))).otherwise(
        rounded
    )


def plain_decimal(number: Column) -> Column:
    """Cast to a string without scientific notation: ``1.0E7`` becomes ``10000000.0``."""
    text = number.cast("string")
    exponent = substring_index(text, "E", -1).try_cast("int")
    digits = regexp_replace(text, r"0*E.*|[-.]", "")
    fraction = concat(lit("0."), repeat(lit("0"), -exponent - 1), digits)
    padded = concat(digits, repeat(lit("0"), exponent + 2 - length(digits)))
    expanded = when(exponent < 0, fraction).otherwise(
        overlay(padded, lit("."), exponent + 2, 0)
    )
    sign = when(number < 0, "-").otherwise("")
    return when(text.contains("E"), concat(sign, expanded)).otherwise(text)


def _format_large_double(magnitude: Column) -> Column:
    """Format a double of at least 2^63 by decomposing it into a bigint times a power of two.

    Spark has no integer type wide enough, so the product is computed in base-10^9 limbs, least
    significant first. Each step multiplies by at most 2^29 and propagates each carry by one limb.
    """
    base, num_limbs, max_shift = 10**9, 35, 29
    exponent = floor(log2(magnitude)).cast("int") - 60
    zeros = array_repeat(lit(0).cast("long"), num_limbs - 1)
    initial_limbs = array_prepend(
        zeros, (magnitude / F.pow(2.0, exponent)).cast("long")
    )

    def multiply(number: Column, step: Column) -> Column:
        shift = when(step >= 0, least(exponent - step * max_shift, lit(max_shift)))
        factor = F.pow(2.0, greatest(shift, lit(0))).cast("long")

        def multiply_limb(limb: Column, index: Column) -> Column:
            lower_product = zeroifnull(get(number, index - 1)) * factor
            return limb * factor % base + call_function("div", lower_product, lit(base))

        return transform(number, multiply_limb)

    product = aggregate(sequence(lit(-2), lit(2 * num_limbs)), initial_limbs, multiply)
    padded_limbs = transform(
        reverse(product), lambda limb: lpad(limb.cast("string"), 9, "0")
    )
    return ltrim(array_join(padded_limbs, ""), lit("0"))
