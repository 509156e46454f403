"""Flagfall: a bronze, silver and gold warehouse for taxi trips, built from Spark jobs."""

__version__ = "0.1.0"
