"""Evaluation of deployed models' logged scores against actual outcomes."""
