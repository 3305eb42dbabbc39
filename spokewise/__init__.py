"""Bike-share trip analytics on Apache Spark: ingest, stations and zones, demand, fleet, speed, models, privacy."""

__version__ = "0.1.0"
