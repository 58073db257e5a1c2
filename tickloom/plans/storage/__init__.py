"""Partition layouts, schemas and maintenance of the tick stores."""
