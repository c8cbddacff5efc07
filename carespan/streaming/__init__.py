"""Incremental jobs that keep a result table current from a growing source."""
