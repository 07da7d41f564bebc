"""Analytical reports on the star schema. Each takes a SparkSession and a table source, and returns a DataFrame.

Reports that can be served from a single mart also accept ``stored_mart``. When it is set, they read
that mart as last written to a warehouse or database instead of scanning the sales fact table.
"""
