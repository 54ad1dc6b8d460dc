"""Contact models: feature engineering, training, scoring, persistence and versioning."""
