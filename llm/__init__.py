"""Operators of a training-data pipeline: tokenising, cleaning, mixing, search and archiving."""
