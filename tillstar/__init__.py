"""Retail sales warehouse on PySpark: loads point-of-sale exports into staging, a star schema and reporting marts."""

__version__ = "0.1.0"
