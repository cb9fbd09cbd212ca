"""Incremental sources that discover and read new data from landing folders and tables."""
