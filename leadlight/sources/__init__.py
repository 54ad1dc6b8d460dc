"""Readers and writers for warehouse tables, CSV exports, topic messages and job outputs."""
