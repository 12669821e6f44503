"""Ingest dumps, messages and registry files into tables, and export reports."""
