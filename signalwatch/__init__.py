"""Spoofing detection for fleets of satellite-navigation receivers, on Apache Spark."""

__version__ = "0.2.0"
