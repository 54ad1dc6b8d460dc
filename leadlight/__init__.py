"""Lead scoring on Spark: prepare leads, train the contact model, score, route and monitor."""

__version__ = "0.1.0"
