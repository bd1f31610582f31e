"""Scalar Column expressions: calendar parts, unit conversions, categories and labels.

Each function takes and returns pyspark Columns, so it runs inside whole-stage
codegen with no Python on the executors.
"""

from skyfare.functions.calendar import calendar_parts, date_spine, day_name, target_date
from skyfare.functions.labels import rain_category, rain_status, seconds_to_minutes
from skyfare.functions.trips import speed_mph
from skyfare.functions.weather import (
    fahrenheit_to_celsius,
    inches_to_mm,
    knots_to_mps,
    round_measure,
    safe_double,
    temperature_category,
    weather_category,
    weather_condition,
)

__all__ = [
    "calendar_parts", "date_spine", "day_name", "target_date",
    "rain_category", "rain_status", "seconds_to_minutes", "speed_mph",
    "fahrenheit_to_celsius", "inches_to_mm", "knots_to_mps", "round_measure", "safe_double",
    "temperature_category", "weather_category", "weather_condition",
]
