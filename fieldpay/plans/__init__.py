"""Composite pipelines and the jobs that run them over a folder of input tables."""
