"""Schemas, source names, ingest (snapshot, landing, typed load) and published stored tables."""
