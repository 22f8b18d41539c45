"""Rounding, ratios and label formatting.

Two rounding conventions are in use:

* the report path rounds doubles half to even after scaling
  (``rint(x * 10**d) / 10**d``), so 6.25 becomes 6.2;
* the dashboard path rounds exact quotients half away from zero, so 6.25
  becomes 6.3. These are computed in exact integer (decimal) arithmetic from
  sums and counts, never from a rounded double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_even(x: str | Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals (scale, rint, unscale)."""
    scale = float(10 ** digits)
    # adding 0.0 turns a negative zero into zero
    return F.rint(_col(x).cast("double") * scale) / scale + F.lit(0.0)


def exact_mean(total: str | Column, n: str | Column) -> Column:
    """Mean from an exact integer sum and a count, as a double; null when n is 0."""
    total, n = _col(total), _col(n)
    return F.when(n > 0, total.cast("double") / n.cast("double"))


def div_half_away(num: str | Column, den: str | Column) -> Column:
    """num / den rounded to an integer, halves away from zero, in exact arithmetic.

    Both arguments are integers (long or decimal with scale 0); the quotient
    must fit in a long (means and scaled percentages do). Null when the
    denominator is 0 or either side is null.
    """
    num = _col(num).cast(EXACT)
    den = _col(den).cast(EXACT)
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    two = F.lit(2).cast(EXACT)
    q = _integral_div(two * F.abs(num) + F.abs(den), two * F.abs(den))
    return F.when(den != 0, sign * q)


def _integral_div(a: Column, b: Column) -> Column:
    """Floor division of exact non-negative integers, as a long.

    ``div`` is the SQL integral division operator; it keeps decimal(38,0)
    operands exact.
    """
    return F.call_function("div", a, b)


def ratio_pct(part: str | Column, total: str | Column) -> Column:
    """part / total * 100 in doubles, in that operand order; null when total is 0."""
    return F.try_divide(_col(part).cast("double"), _col(total).cast("double")) * F.lit(100.0)


def relative_change_pct(new: str | Column, old: str | Column) -> Column:
    """(new - old) / old * 100; null when either is null or old is 0."""
    new, old = _col(new).cast("double"), _col(old).cast("double")
    return F.when(old != 0, (new - old) / old * F.lit(100.0))


def thousands(x: str | Column) -> Column:
    """Integer text with comma thousands separators (1234567 -> 1,234,567)."""
    return F.format_number(_col(x), 0)
