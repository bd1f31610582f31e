"""skyfare: taxi trip and weather analytics on Spark.

Trips and daily weather move through raw, silver and gold layers; the gold
tables feed dashboard reports on how weather relates to trip demand,
duration and revenue. Every transform is a DataFrame -> DataFrame function
built from Spark SQL expressions, so Catalyst plans it and the work runs on
the executors.
"""

from skyfare.config import AnalysisWindow, DEFAULT_STATION, DEFAULT_WINDOW

__all__ = ["AnalysisWindow", "DEFAULT_STATION", "DEFAULT_WINDOW"]
