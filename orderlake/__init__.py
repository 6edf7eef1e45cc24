"""Spark pipeline for sales order lines, from raw CSV files through bronze and silver tables to gold datasets."""

__version__ = "0.1.0"
