"""I/O for input tables, partitioned stores, reports and the shared working directory."""
