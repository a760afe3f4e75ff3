"""Data ingestion, maintenance, reporting and modelling for a food-delivery marketplace on Spark."""

__version__ = "0.1.0"
