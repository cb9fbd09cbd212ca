"""Load declared schemas from Avro schema files and enforce them on batches."""
