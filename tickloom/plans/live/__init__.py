"""Queries that run streaming jobs over all available table data and return their output."""
