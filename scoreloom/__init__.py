"""Scoreloom builds a warehouse of reported model-evaluation scores on Apache Spark."""

__version__ = "0.1.0"
