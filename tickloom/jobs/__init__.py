"""Batch jobs that read and write storage paths, run by a scheduler or from the command line."""
