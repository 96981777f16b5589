"""Schemas, table readers, the Parquet topic store and the Kafka mapping."""
