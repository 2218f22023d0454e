"""Readers with declared schemas, ticket ingestion and table sinks."""
