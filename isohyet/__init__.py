"""Analytics for archives of daily weather-station readings, built on Spark DataFrames."""

__version__ = "0.1.0"
