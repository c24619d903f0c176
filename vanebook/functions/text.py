"""String formatting for dates, integers and request URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    concat,
    floor,
    get,
    isnan,
    least,
    lit,
    log2,
    lpad,
    ltrim,
    replace,
    rint,
    sequence,
    transform,
    when,
)

_LIMB_BASE = 10**9
_MAX_DOUBLE_LIMBS = 35
# 2**9 divides the limb base, so carries never cascade.
_BITS_PER_STEP = 9


def format_iso_date(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return timestamp.cast("date").cast("string")


def whole_number_text(number: Column) -> Column:
    """Round a double to an integer (half to even) and format it without an exponent or separators.

    Values that round to zero keep their sign (``-0``). Non-finite values become ``nan``, ``inf`` and ``-inf``.
    """
    rounded = rint(number)
    magnitude = F.abs(rounded)
    digits = (
        when(magnitude < 2.0**63, magnitude.cast("bigint").cast("string"))
        .when(isnan(magnitude), "nan")
        .when(magnitude == float("inf"), "inf")
        .otherwise(_format_large_double(magnitude))
    )
    # -0.0 and 0.0 compare equal, so check the sign of the reciprocal (-inf or inf).
    is_negative = (rounded < 0) | ((rounded == 0) & (F.pow(rounded, -1) < 0))
    return concat(when(is_negative, "-").otherwise(""), digits)


def _format_large_double(magnitude: Column) -> Column:
    """Return the exact digits of a double too large for a bigint. Spark's formatters zero-pad after 17 digits.

    Splits the double into an integer mantissa and a power of two, then multiplies them using nine-digit limbs.
    """
    exponent = (floor(log2(magnitude)) - 56).cast("int")
    mantissa = (magnitude / F.pow(lit(2.0), exponent)).cast("bigint")
    zeros = array_repeat(lit(0).cast("bigint"), _MAX_DOUBLE_LIMBS - 2)

    def carry(value: Column) -> Column:
        return call_function("div", value, lit(_LIMB_BASE))

    def shift_left(limbs: Column, remaining_bits: Column) -> Column:
        factor = F.pow(lit(2.0), least(remaining_bits, lit(_BITS_PER_STEP))).cast(
            "bigint"
        )
        return transform(
            limbs,
            lambda limb, i: limb * factor % _LIMB_BASE
            + carry(coalesce(get(limbs, i + 1), lit(0)) * factor),
        )

    initial_limbs = concat(zeros, array(carry(mantissa), mantissa % _LIMB_BASE))
    product = aggregate(
        sequence(exponent, lit(1), lit(-_BITS_PER_STEP)), initial_limbs, shift_left
    )
    return ltrim(
        array_join(
            transform(product, lambda limb: lpad(limb.cast("string"), 9, "0")), ""
        ),
        lit("0"),
    )


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder in ``template`` with the matching column, cast to string."""
    text = lit(template)
    for name, value in values.items():
        text = replace(text, lit(f"{{{name}}}"), value.cast("string"))
    return text
