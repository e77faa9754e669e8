"""Houselights: PySpark jobs for the audience data warehouse of a live-video service."""

__version__ = "0.1.0"
