"""Spark jobs for raw text: word counts, traffic totals, order joins and log cleaning."""

__version__ = "0.1.0"
