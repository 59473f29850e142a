"""The two classifiers and their persistence helpers."""
