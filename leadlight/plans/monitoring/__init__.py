"""Monitoring for data drift, scoring service health and score fairness."""
