"""Column helpers for work on whole texts inside array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def small_letters(text: Column) -> Column:
    """A text with A to Z in lower case and everything else unchanged."""
    return F.translate(text, CAPITALS, SMALL)
