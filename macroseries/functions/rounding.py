"""Decimal rounding of double columns.

Floating-point means and ratios often land a hair below or above a tie
(2.675 is stored as 2.67499999...).  Rounding through a decimal first snaps
the value to ten places, so a tie is recognised as a tie and the result does
not depend on the order in which an engine summed the inputs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used to snap a double before rounding: 18 integer digits, 10 places.
_SNAP = "decimal(28,10)"


def _or_whole(rounded: Column, col: Column) -> Column:
    """``rounded``, or the value itself where it is too large to have decimals."""
    return F.coalesce(rounded.cast("double"), F.when(F.abs(col) >= 1e17, F.when(~F.isnan(col), col)))


def round_half_away(col: Column, scale: int) -> Column:
    """Round to ``scale`` places, ties away from zero (gold-layer rounding)."""
    return _or_whole(F.round(col.try_cast(_SNAP), scale), col)


def round_half_even(col: Column, scale: int) -> Column:
    """Round to ``scale`` places, ties to the even digit (notebook rounding)."""
    return _or_whole(F.bround(col.try_cast(_SNAP), scale), col)
