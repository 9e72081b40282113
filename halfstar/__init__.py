"""Analytics and rating prediction for large tables of movie ratings, on Spark."""

__version__ = "0.2.0"
