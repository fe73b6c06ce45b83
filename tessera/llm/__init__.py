"""Operators that clean, deduplicate, score and pack text for training data."""
