"""Trip measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def speed_mph(miles: Column, seconds: Column) -> Column:
    """Miles per hour when the duration is positive, else NULL.

    The divisor is a double literal: a decimal literal would turn the quotient
    into a decimal and lose precision.
    """
    return F.when(seconds > 0, miles / (seconds / F.lit(3600.0)))
