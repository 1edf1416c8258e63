"""Spark-native product analytics for subscription businesses."""

__version__ = "0.1.0"
