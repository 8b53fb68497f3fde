"""Interchangeable toxicity classifiers for messages."""
