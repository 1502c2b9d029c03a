"""Build cycling and hiking map layers from OpenStreetMap-style tables with Spark."""

__version__ = "0.1.0"
