"""Spark MLlib models that predict values the rules cannot derive, evaluated on a holdout set."""
