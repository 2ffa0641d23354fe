"""Spark jobs that turn flight and weather feeds into features, profiles and delay models."""

__version__ = "0.1.0"
