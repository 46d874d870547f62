"""A medallion (bronze, silver, gold) data lake for retail order lines, built on PySpark."""

__version__ = "0.1.0"
