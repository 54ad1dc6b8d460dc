"""Curation jobs that clean and update the lead and score tables and prepare them for training."""
