"""Readers and writers for CSV exports, delivered files, archived tables and keyed tables."""
