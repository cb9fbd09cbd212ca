"""Table sinks for job output."""
