"""Starreel: a star-schema warehouse for film and series catalogs, built on Spark."""

__version__ = "0.1.0"
