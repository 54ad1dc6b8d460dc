"""Ingest raw CSV exports into typed, validated and split lead tables."""
