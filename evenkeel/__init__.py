"""Measure stake and reward concentration over time with Spark."""

__version__ = "0.1.0"
