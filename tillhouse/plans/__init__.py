"""Batch jobs that maintain the warehouse: landing, curation, daily loads, corrections and erasure."""
