"""Number parsing and exact ratio comparison."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# A numeric score: optional sign, digits, optional decimal point, digits,
# matched over the whole string with ASCII digits only.
DECIMAL_PATTERN = r"\A[-+]?[0-9]*\.?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str) -> Column:
    """The value as a double when it matches ``DECIMAL_PATTERN``, else null.

    ``try_cast`` alone is too lax: it accepts ``1e3``, ``NaN``, ``5.`` and
    padded values, all of which the pattern rejects.
    """
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def exact_at_least(numerator: Column, denominator: Column, threshold: float) -> Column:
    """``numerator / denominator >= threshold`` in exact integer arithmetic.

    The threshold is read as the decimal it is written as (``0.4`` is 2/5),
    so a ratio exactly on it is kept however a division would round.
    """
    frac = Fraction(str(threshold))
    return numerator * F.lit(frac.denominator) >= denominator * F.lit(frac.numerator)
