"""Readers and writers for typed tables, raw CSV and JSON feeds, and job outputs."""
