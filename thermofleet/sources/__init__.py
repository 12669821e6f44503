"""Readers for tables, documents and files, and atomic writers for results."""
