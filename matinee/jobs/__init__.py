"""Schedulable jobs for feature building, training, inference and recommendation refresh."""
