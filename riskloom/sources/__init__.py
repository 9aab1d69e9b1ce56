"""Readers and writers for CSV feeds, full tables, snapshot tables and the shared scratch directory."""
