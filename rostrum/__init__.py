"""Predict and evaluate top-three finishes in motor races with Spark."""
