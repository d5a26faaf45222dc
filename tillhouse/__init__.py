"""A retail data warehouse, customer segmentation and basket analysis on PySpark."""

__version__ = "0.1.0"
