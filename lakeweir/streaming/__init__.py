"""Load tables from Structured Streaming queries with exactly-once micro-batch writes."""
