"""Exploratory profiling of the lead data."""
