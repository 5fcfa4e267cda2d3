"""Spark jobs that rank rated items, score players, analyse trip and link graphs and repair review files."""

__version__ = "0.1.0"
