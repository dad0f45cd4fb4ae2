"""Droveway: load livestock transport permits into a linked registry of farms, enterprises and movements."""

__version__ = "0.1.0"
