"""Exact money arithmetic and half-up rounding.

Money fields are doubles with at most four decimal places. Summing them as doubles makes
totals depend on the order of addition, so sums are taken as DECIMAL(38, 4), which is exact,
and only the final value becomes a double. Ratios are rounded half-up (on the magnitude) from
the exact rational value with integer arithmetic, so no intermediate rounding can push a value
across a rounding boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SCALE = 4
MONEY_TYPE = f"decimal(38,{MONEY_SCALE})"
_WIDE = "decimal(38,0)"


def money(col: Column | str) -> Column:
    """A money or fraction value as an exact decimal with four places."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY_TYPE)


def round_money(col: Column, places: int) -> Column:
    """Round an exact decimal half-up (away from zero) and return it as a double."""
    return F.round(col.cast(MONEY_TYPE), places).cast("double")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact integer division of a non-negative by a positive whole decimal."""
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def ratio_half_up(num: Column, den: Column, places: int, num_scale: int = 0) -> Column:
    """``num / den`` rounded half-up on its magnitude to ``places`` digits, as a double.

    ``num`` is an integer, or an exact decimal with at most ``num_scale`` fraction digits; ``den``
    is a positive integer. NULL when ``den`` is 0 or NULL or ``num`` is NULL. The value is
    ``sign(n) * floor((2 * |n| * 10^p + d) / (2 * d)) / 10^p`` over integers, with ``n`` and ``d``
    scaled by ``10^num_scale``.
    """
    scale = 10 ** num_scale
    n = (num.cast(f"decimal(38,{num_scale})") * F.lit(scale)).cast(_WIDE)
    d = (den.cast(_WIDE) * F.lit(scale)).cast(_WIDE)
    top = (F.lit(2) * F.abs(n) * F.lit(10 ** places) + d).cast(_WIDE)
    q = F.when(d > 0, _floor_div(top, (F.lit(2) * d).cast(_WIDE)))
    signed = F.when(n < 0, -q).otherwise(q)
    return signed.cast("double") / F.lit(float(10 ** places))
