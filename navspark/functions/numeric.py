"""Exact numeric expressions: guarded casts and once-rounded decimal ratios.

Spark's decimal division keeps at most 38 digits and rounds the quotient to
a derived scale, so ``round(a / b, 9)`` can round twice.  Ratios here are
computed on integers instead: ``sign * ((2|A| + |B|) div 2|B|)`` with ``A``
and ``B`` scaled to whole units of 1e-9, which rounds half away from zero
exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from decimal import Decimal

from navspark.sources.schemas import MONEY, RATIO

_NANO = Decimal("0.000000001")

# Doubles at or beyond this magnitude do not fit a signed 64-bit integer.
_LONG_LIMIT = 9.2e18


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(c: Column) -> Column:
    return (~F.isnan(c)) & (F.abs(c) < F.lit(_LONG_LIMIT))


def whole_half_away(c) -> Column:
    """Double -> bigint, rounded half away from zero; NULL if not finite or
    out of range."""
    c = _col(c)
    return F.when(_finite(c), F.round(c, 0).cast("bigint"))


def ceil_whole(c) -> Column:
    """Double -> bigint rounded up (1.00000021 gives 2); NULL if not finite."""
    c = _col(c)
    return F.when(_finite(c), F.ceil(c).cast("bigint"))


def to_money(c) -> Column:
    """Any number -> decimal(24,9) rounded to 9 places; NULL when it does not fit."""
    return _col(c).try_cast(MONEY)


def money(c) -> Column:
    """Cast a wider decimal (a sum, a difference) back to money, NULL on overflow."""
    return _col(c).try_cast(MONEY)


def rounded_ratio(numerator, denominator, den_scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to 9 places.

    ``numerator`` is money (scale 9); ``denominator`` is a whole number
    (``den_scale=0``) or money (``den_scale=9``).  Returns ``decimal(19,9)``;
    NULL when the denominator is NULL or 0 or the ratio does not fit."""
    n_units = (_col(numerator).cast(MONEY) * F.lit(10**9)).cast("decimal(38,0)")
    if den_scale == 9:
        n_units = (n_units * F.lit(10**9)).cast("decimal(38,0)")
        d_units = (_col(denominator).cast(MONEY) * F.lit(10**9)).cast("decimal(38,0)")
    elif den_scale == 0:
        d_units = _col(denominator).cast("decimal(38,0)")
    else:
        raise ValueError("den_scale must be 0 or 9")
    abs_n, abs_d = F.abs(n_units), F.abs(d_units)
    # Keeps the quotient, in units of 1e-9, within 20 digits; the last cast decides.
    fits = abs_n.cast("double") < abs_d.cast("double") * F.lit(9e19)
    top = (abs_n * F.lit(2) + abs_d).cast("decimal(38,0)")
    bottom = (abs_d * F.lit(2)).cast("decimal(38,0)")
    units = ((top - top % bottom) / bottom).cast("decimal(20,0)")
    signed = F.when((n_units < 0) != (d_units < 0), -units).otherwise(units)
    ratio = (signed * F.lit(_NANO)).try_cast(RATIO)
    return F.when(d_units.isNotNull() & (d_units != 0) & fits, ratio)


def money_times_ratio(amount, ratio) -> Column:
    """``amount * ratio`` rounded once, half away from zero, to money; NULL on overflow.

    The exact product may have 43 digits, more than a decimal holds.  The amount's
    units of 1e-9 are therefore split: the upper part times the ratio is a whole
    number of units, and only the lower part's product needs rounding."""
    a_units = (_col(amount).cast(MONEY) * F.lit(10**9)).cast("decimal(24,0)")
    r_units = F.abs((_col(ratio).cast(RATIO) * F.lit(10**9)).cast("decimal(19,0)"))
    low = (F.abs(a_units) % F.lit(10**12)).cast("decimal(12,0)")
    high = ((F.abs(a_units) - low) / F.lit(10**12)).cast("decimal(12,0)")
    nano = F.lit(10**9)
    rest = (low * r_units + F.lit(5 * 10**8)).cast("decimal(38,0)")
    units = (high * r_units * F.lit(1000)).cast("decimal(38,0)") + ((rest - rest % nano) / nano).cast("decimal(38,0)")
    signed = F.when((a_units < 0) != (_col(ratio) < 0), -units).otherwise(units)
    return (signed.try_cast("decimal(25,0)") * F.lit(_NANO)).try_cast(MONEY)


def plain_number_text(c) -> Column:
    """A number as plain decimal text without trailing fractional zeros
    (``-1.000000000`` -> ``-1``, ``0.500`` -> ``0.5``)."""
    s = _col(c).cast("string")
    return F.when(
        F.instr(s, ".") > 0,
        F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", ""),
    ).otherwise(s)
