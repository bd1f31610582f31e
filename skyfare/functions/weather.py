"""Weather conversions and categories.

The station reports Fahrenheit, inches and knots; raw weather stores Celsius,
millimetres and metres per second, rounded to one decimal. A reading of exactly
zero degrees Fahrenheit or zero knots is treated as missing, as is a converted
temperature of exactly 0 °C (so 32 °F is stored as NULL); `zero_is_null=False`
turns that off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading counts as a number only when it is plain decimal text.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Condition names mapped to each weather category; anything else is 'Other'.
WEATHER_CATEGORIES = [
    ("Rainy", ["Rain", "Drizzle", "Thunderstorm"]),
    ("Snowy", ["Snow", "Sleet"]),
    ("Clear", ["Clear", "Sun"]),
    ("Cloudy", ["Clouds", "Mist", "Fog"]),
]
OTHER_CATEGORY = "Other"

# Upper limits in °C of each temperature category; above the last is 'Hot'.
TEMPERATURE_CATEGORIES = [("Freezing", 0), ("Cold", 10), ("Cool", 20), ("Warm", 30)]
HOT_CATEGORY = "Hot"

ALLOWED_WEATHER_CATEGORIES = [c for c, _ in WEATHER_CATEGORIES] + [OTHER_CATEGORY]
ALLOWED_TEMPERATURE_CATEGORIES = [c for c, _ in TEMPERATURE_CATEGORIES] + [HOT_CATEGORY]


def safe_double(text: Column, missing_codes: Sequence[float] = ()) -> Column:
    """Reads decimal text as a double; anything else (junk, NaN words) gives NULL.

    `missing_codes` lists sentinel values (such as 9999.9) to turn into NULL too;
    by default sentinels count as readings.
    """
    value = F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    if missing_codes:
        value = F.when(~value.isin(*missing_codes), value)
    return value


def fahrenheit_to_celsius(f: Column, zero_is_null: bool = True) -> Column:
    """(f - 32) * 5 / 9; a reading of exactly 0 °F is missing unless zero_is_null is off."""
    src = F.nullif(f, F.lit(0.0)) if zero_is_null else f
    return (src - 32) * 5 / 9


def inches_to_mm(p: Column) -> Column:
    """p * 25.4; a missing amount counts as 0.0 mm."""
    return F.coalesce(p * 25.4, F.lit(0.0))


def knots_to_mps(w: Column, zero_is_null: bool = True) -> Column:
    """w * 0.514 (the loader's factor); calm (exactly 0) is missing unless zero_is_null is off."""
    src = F.nullif(w, F.lit(0.0)) if zero_is_null else w
    return src * 0.514


def round_measure(x: Column, zero_is_null: bool = False) -> Column:
    """Rounds to one decimal from the exact binary value, ties to even.

    Spark's round() works on the shortest decimal text of a double and so rounds
    6.35 (stored as 6.3499...) up; format_number formats the exact binary value.
    With zero_is_null an input of exactly 0 gives NULL.
    """
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    rounded = F.when(finite, F.regexp_replace(F.format_number(x, 1), ",", "").cast("double")).otherwise(x)
    return F.when(x != 0, rounded) if zero_is_null else rounded


def weather_condition(mm: Column, celsius: Column) -> Column:
    """Condition from unrounded values: > 5 mm Rain, > 0 mm Drizzle, below 0 °C Cold, else Clear."""
    return (F.when(mm > 5, "Rain")
            .when(mm > 0, "Drizzle")
            .when(celsius.isNotNull() & (celsius < 0), "Cold")
            .otherwise("Clear"))


def weather_category(condition: Column) -> Column:
    """Category of a condition by exact, case- and space-sensitive match; NULL gives 'Other'."""
    expr = None
    for category, names in WEATHER_CATEGORIES:
        test = condition.isin(*names)
        expr = F.when(test, category) if expr is None else expr.when(test, category)
    return expr.otherwise(OTHER_CATEGORY)


def temperature_category(celsius: Column) -> Column:
    """Band of a temperature; NULL falls through to 'Hot', as in the dashboard model."""
    expr = None
    for category, limit in TEMPERATURE_CATEGORIES:
        test = celsius < limit
        expr = F.when(test, category) if expr is None else expr.when(test, category)
    return expr.otherwise(HOT_CATEGORY)
