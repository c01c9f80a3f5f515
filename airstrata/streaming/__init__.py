"""Structured Streaming jobs.

Each job takes a warehouse and streaming DataFrames from any source, and returns the started query. By default
it processes the available data and stops; with ``every="1 minute"`` it keeps running. Checkpoints are stored
under the warehouse's ``checkpoints/``, and a micro-batch that is retried after a failure is not counted twice.
"""
