"""Structured Streaming versions of the batch loads.

Each job takes streaming DataFrames and returns a ``DataStreamWriter``; the caller chooses the trigger and the
checkpoint. A job's output tables are tied to that single checkpoint.
"""
