"""Loaders for trip lines and files, stations, weather, zone layers and routes."""
