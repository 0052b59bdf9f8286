"""Readers and writers for tables, archives, the run log, JSON documents and CSV exports."""
