"""Queries for data quality, execution, order books and signal analysis."""
