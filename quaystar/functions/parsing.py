"""Strict parsers for numbers and dates in text feeds. Each returns null for invalid input.

Spark's casts alone are too lenient (they trim tabs, and accept ``NaN`` or ISO dates), so a regex
validates the format and the cast only converts.
"""

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)"

INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = rf"\A *+{_DIGITS}(?:[eE][+-]?[0-9]++)? *+\z"
_PLAIN_DECIMAL_PATTERN = rf"\A *+{_DIGITS} *+\z"
_PARTS_PATTERN = r"\A *+([+-]?)([0-9]*+)\.?([0-9]*+)[eE]?([+-]?[0-9]*+)"
_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"

_MAX_PRECISION = 38


def integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces: ``007`` is 7, and ``7.0`` is invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def parse_decimal(text: Column, sql_type: str, rate: Decimal | None = None) -> Column:
    """Parse a number with a decimal comma or point and an optional exponent, multiplying by ``rate`` if given.

    Uses decimal arithmetic and rounds the result once, half away from zero.
    """
    number = F.replace(text, F.lit(","), F.lit("."))
    value = (
        number.try_cast(sql_type)
        if rate is None
        else apply_rate(number, rate, sql_type)
    )
    # An exponent such as 1e-999999999 would make the decimal cast expand a billion digits.
    magnitude = F.abs(number.try_cast("double"))
    guarded = F.when(magnitude < 1e-40, F.lit(0).cast(sql_type)).when(
        magnitude < 1e40, value
    )
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), value).when(
        text.rlike(DECIMAL_PATTERN), guarded
    )


def apply_rate(number: Column, rate: Decimal, sql_type: str) -> Column:
    """Multiply a decimal-point numeric string by a positive ``rate`` and cast to ``sql_type``; null on overflow.

    The product is exact for any number of digits. Typical amounts fit in Spark's decimal type, and longer ones fall
    back to long multiplication.
    """
    precision, scale = map(int, re.findall(r"\d+", sql_type))
    integer_digits = precision - scale + max(0, -rate.adjusted())
    _, digits, exponent = rate.as_tuple()
    input_precision = _MAX_PRECISION - 1 - max(len(digits), -exponent)
    input_scale = input_precision - integer_digits
    native_product = (
        number.try_cast(f"decimal({input_precision},{input_scale})") * F.lit(rate)
    ).try_cast(sql_type)
    # A short number with an exponent can exceed input_scale, but only when its product rounds to zero.
    is_long = F.length(number) > input_scale - scale - max(0, rate.adjusted())
    return F.when(
        is_long, _long_multiply(number, rate, scale + 1).try_cast(sql_type)
    ).otherwise(native_product)


def _long_multiply(number: Column, rate: Decimal, scale: int) -> Column:
    """Return ``number * rate`` as a string truncated to at least ``scale`` decimal places, enough for rounding."""
    rate_scale = max(0, -rate.as_tuple().exponent)
    factor = int(rate.scaleb(rate_scale))
    sign, int_part, frac_part, exponent = (
        F.regexp_extract(number, _PARTS_PATTERN, group) for group in range(1, 5)
    )
    head_len = F.length(int_part) + F.zeroifnull(exponent.try_cast("int")) + scale
    digits = F.concat(
        F.repeat(F.lit("0"), 1 - head_len),
        int_part,
        frac_part,
        F.repeat(F.lit("0"), head_len),
    )
    head = F.left(digits, F.greatest(head_len, F.lit(1)))
    tail = F.substr(digits, F.greatest(head_len, F.lit(1)) + 1)
    tail_carry = F.aggregate(
        F.reverse(F.regexp_extract_all(tail, F.lit("."), 0)),
        F.lit(0).cast("bigint"),
        lambda carry, digit: F.call_function(
            "div", digit.cast("bigint") * factor + carry, F.lit(10)
        ),
    )
    product = (
        head.try_cast(f"decimal({_MAX_PRECISION - 2 - len(str(factor))})") * factor
        + tail_carry
    )
    return F.concat(sign, product.cast("string"), F.lit(f"e-{scale + rate_scale}"))


def day_first_date(text: Column) -> Column:
    """Parse a valid calendar date in day/month/year format, with or without leading zeros."""
    day_and_month = F.substring_index(text, "/", 2)
    year_first = F.concat_ws(
        "-",
        F.substring_index(text, "/", -1),
        F.substring_index(day_and_month, "/", -1),
        F.substring_index(text, "/", 1),
    )
    return F.when(text.rlike(_DATE_PATTERN), year_first.try_cast("date"))
