"""Numeric parsing, rounding and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpace.functions.text import trim_ws

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
# Comma decimals, bare fractions, 'NaN', 'inf' and empty text do not match.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def finite_or_null(c: Column) -> Column:
    """NULL for NaN and the infinities, the value otherwise."""
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None)).otherwise(c)


def parse_plain_number(c: Column, trimmed: bool = False) -> Column:
    """Double from text holding a plain decimal number, NULL for anything else."""
    t = c if trimmed else trim_ws(c)
    value = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
    return finite_or_null(value)


# Seconds and money are summed as whole millionths: exact for inputs with up to six
# decimals and independent of the order of rows. Ordinary values are summed as 64-bit
# integers, which are far cheaper than wide decimals, larger ones as decimals. Those from
# 1e21 on, which no decimal can add up safely, are summed as doubles.
MICROS = 1_000_000.0
ORDINARY = 1e12  # millionths; summed in halves of 20 bits, trillions of them fit two longs
HUGE = 1e27  # millionths


def stable_sum(c: Column) -> Column:
    """The sum of finite doubles as a struct of partial sums, without any cap.

    Merge such sums with :func:`merged_sums`; read them with :func:`sum_to_double` or
    :func:`mean_of_sum`. Below 1e21, each value counts rounded half to even to a millionth
    and the order of rows doesn't matter; larger values add up to a double's precision.
    """
    huge = F.abs(c) >= HUGE / MICROS
    micros = F.when(~huge, F.rint(c * F.lit(MICROS)))
    ordinary = F.abs(micros) < ORDINARY
    short = F.when(ordinary, micros.cast("long"))
    high, low = F.sum(F.shiftright(short, 20)), F.sum(short.bitwiseAND(F.lit((1 << 20) - 1)))
    small_sum = (high.cast("decimal(20,0)") * F.lit(1 << 20).cast("decimal(7,0)") + low.cast("decimal(20,0)")).cast("decimal(38,0)")
    large_sum = F.sum(F.when(~ordinary, micros.cast("decimal(38,0)")))
    none = F.lit(0).cast("decimal(38,0)")
    total = (F.coalesce(small_sum, none) + F.coalesce(large_sum, none)).cast("decimal(38,0)")
    return F.struct(total.alias("micros"), F.sum(F.when(huge, c)).alias("huge"))


def merged_sums(c: Column) -> Column:
    """The sum of several such sums."""
    return F.struct(F.sum(c["micros"]).cast("decimal(38,0)").alias("micros"), F.sum(c["huge"]).alias("huge"))


def sum_to_double(c: Column) -> Column:
    """The sum in units; 0 if it has no values."""
    return F.coalesce(c["micros"].cast("double"), F.lit(0.0)) / F.lit(MICROS) + F.coalesce(c["huge"], F.lit(0.0))


def mean_of_sum(c: Column, count: Column) -> Column:
    """A sum over a number of values; NULL for none."""
    count = count.cast("double")
    return F.try_divide(c["micros"].cast("double"), count * MICROS) + F.coalesce(F.try_divide(c["huge"], count), F.lit(0.0))


def round_half_even(c: Column, digits: int) -> Column:
    """Round a double half to even on its binary value: rint(x * 10^d) / 10^d."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def pct_of(part: Column, whole: Column, digits: int = 1) -> Column:
    """100 * part / whole rounded half to even; NULL when whole is 0 or NULL."""
    return round_half_even(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), digits)


def format_mmss(seconds: Column) -> Column:
    """Floored 'm:ss' of a number of seconds; empty text when it is NULL.

    Minutes are unbounded and both parts are floored, so 89.9 gives '1:29'.
    """
    minutes = F.floor(seconds / 60.0)
    rest = F.floor(F.pmod(seconds, F.lit(60.0)))
    return F.when(seconds.isNull(), F.lit("")).otherwise(
        F.format_string("%d:%02d", minutes, rest)
    )
