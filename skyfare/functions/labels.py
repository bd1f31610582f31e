"""Dashboard labels. The labels are output data, so the Spanish text stays as it is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rain bands in mm, first match wins: dry, light (< 5), moderate (< 15), heavy (the rest).
RAIN_BANDS = ["Sin lluvia", "Lluvia ligera", "Lluvia moderada", "Lluvia intensa"]
# Range suffixes some reports append to the last three band names.
RAIN_BAND_RANGES = ["", " (<5mm)", " (5-15mm)", " (>15mm)"]


def rain_category(mm: Column, with_ranges: bool = False) -> Column:
    """Rain band of a day's precipitation. NULL precipitation falls to the heavy band."""
    labels = [b + (r if with_ranges else "") for b, r in zip(RAIN_BANDS, RAIN_BAND_RANGES)]
    return (F.when(mm == 0, labels[0])
            .when(mm < 5, labels[1])
            .when(mm < 15, labels[2])
            .otherwise(labels[3]))


def rain_status(mm: Column) -> Column:
    """'Con lluvia' when precipitation is above 0, otherwise (NULL included) 'Sin lluvia'."""
    return F.when(mm > 0, "Con lluvia").otherwise("Sin lluvia")


def seconds_to_minutes(seconds: Column) -> Column:
    """Floating-point minutes."""
    return seconds / F.lit(60.0)
