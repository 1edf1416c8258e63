"""Readers, schemas, normalisation and writers."""

from subpulse.sources.tables import SCHEMAS, Tables, load_raw, load_tables, normalise, read_raw

__all__ = ["SCHEMAS", "Tables", "load_raw", "load_tables", "normalise", "read_raw"]
