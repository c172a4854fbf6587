"""Readers and writers: raw feeds with declared schemas, layer tables, CSV export."""
