"""Spark jobs for sales, layoff, market, credit and policy-statement analytics."""

__version__ = "0.1.0"
