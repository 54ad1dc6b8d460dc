"""Contact model training, tuning, comparison and batch scoring."""
