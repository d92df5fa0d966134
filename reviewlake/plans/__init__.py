"""Batch jobs: Bronze to Silver to Gold, reports, quality checks and governance."""
