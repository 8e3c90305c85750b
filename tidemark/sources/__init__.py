"""Readers: the raw tables, tab-separated series files and saved JSON responses."""
