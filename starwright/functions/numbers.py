"""Parse numbers and boolean flags from strings, accepting a comma or a dot as the decimal separator."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.missing import is_missing
from starwright.functions.text import PADDING_PATTERN

# Spark's cast also accepts "12d", "0x1p3", "NaN" and "Infinity", so validate the format first.
_NUMBER_PATTERN = rf"\A{PADDING_PATTERN}([+-]?(?:\d++[.,]?\d*+|[.,]\d++)(?:[eE][+-]?\d++)?){PADDING_PATTERN}\z"
# Fast path for the common format, which needs no trimming and is too short to overflow.
_PLAIN_NUMBER_PATTERN = r"\A-?\d{1,18}+[.,]?\d{0,18}+\z"

_TRUE_PATTERN = r"\A(?i:true|yes|1)\z"
_FALSE_PATTERN = r"\A(?i:false|no|0)\z"


def _as_double(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit(".")).cast("double")


def is_finite(number: Column) -> Column:
    """Check whether the number is neither infinite nor NaN."""
    return F.abs(number) <= sys.float_info.max


def _parse_any_number(cell: Column) -> Column:
    amount = F.when(
        cell.rlike(_NUMBER_PATTERN),
        _as_double(F.regexp_extract(cell, _NUMBER_PATTERN, 1)),
    )
    return F.when(is_finite(amount), amount)


def parse_number(cell: Column) -> Column:
    """Parse a finite double, or return null. Commas are always decimal separators, so "1.234,50" is invalid."""
    return F.when(cell.rlike(_PLAIN_NUMBER_PATTERN), _as_double(cell)).otherwise(
        _parse_any_number(cell)
    )


def is_malformed_number(cell: Column) -> Column:
    """Check whether the value is present but cannot be parsed as a number. The result is never null."""
    return (
        ~is_missing(cell)
        & ~cell.rlike(_PLAIN_NUMBER_PATTERN)
        & F.isnull(_parse_any_number(cell))
    )


def parse_number_strictly(cell: Column) -> Column:
    """Parse like :func:`parse_number`, but fail the job on malformed input. Missing values still return null."""
    parse_error = F.raise_error(F.concat(F.lit("Malformed number: "), cell))
    return F.coalesce(parse_number(cell), F.when(~is_missing(cell), parse_error))


def nullify_int_overflow(number: Column) -> Column:
    """Return the number, or null if its magnitude would overflow a 32-bit integer."""
    return F.when(F.abs(number) < 2.0**31, number)


def round_money(amount: Column, digits: int = 2) -> Column:
    """Scale in binary floating point and round half to even, matching NumPy: 1.015 rounds to 1.01."""
    scale = 10.0**digits
    return F.rint(amount * scale) / scale


def parse_flag(text: Column) -> Column:
    """Parse true/yes/1 and false/no/0 as booleans, ignoring case. Return null for anything else."""
    return F.when(text.rlike(_TRUE_PATTERN), True).when(
        text.rlike(_FALSE_PATTERN), False
    )
