"""Parameters shared by the jobs: the analysis window, the station and the layout."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class AnalysisWindow:
    """An inclusive range of calendar dates."""

    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start: str | dt.date, end: str | dt.date) -> "AnalysisWindow":
        return cls(_as_date(start), _as_date(end))

    @property
    def days(self) -> int:
        """Number of dates in the window; 0 when it is reversed."""
        return max((self.end - self.start).days + 1, 0)

    @property
    def years(self) -> list[str]:
        """Calendar years touched by the window, as the text used by yearly shards."""
        if self.days == 0:
            return []
        return [str(y) for y in range(self.start.year, self.end.year + 1)]


def _as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


# The dashboard studies June to December 2023, both ends inclusive.
DEFAULT_WINDOW = AnalysisWindow(dt.date(2023, 6, 1), dt.date(2023, 12, 31))

# Weather comes from one station, identified by its WBAN number.
DEFAULT_STATION = "94846"

# Days of weather the raw table should cover before the dashboard is trusted.
MIN_WEATHER_DAYS = 180

# The payment column may stay in raw tables only.
RESTRICTED_COLUMNS = ("payment_type",)
