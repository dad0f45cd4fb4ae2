"""Planar geometry on Spark: edge proximity search, polygon overlay and ring topology checks."""
