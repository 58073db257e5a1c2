"""Queries that ingest raw feeds into tick stores and audit message outcomes."""
