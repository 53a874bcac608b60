"""Retail sales analytics and cluster monitoring on Apache Spark."""

__version__ = "0.1.0"
