"""Rounding of shares to a fixed number of decimals, exact halves rounded up.

A share k/n computed in floating point can land just below an exact half (0.145 is stored as
0.14499999...), so rounding the double can go the wrong way.  The integer form
floor((2 * 10^d * k + n) / (2n)) / 10^d rounds the exact rational k/n instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_rate_half_up(k: Column, n: Column, digits: int = 2) -> Column:
    """Round the share k/n (integer counts, n > 0) to ``digits`` decimals, exact halves up."""
    scale = 10**digits
    k = k.cast("long")
    n = n.cast("long")
    numerator = k * F.lit(2 * scale) + n
    denominator = n * F.lit(2)
    return F.floor(numerator / denominator).cast("double") / F.lit(float(scale))
