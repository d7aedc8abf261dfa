"""Structured Streaming jobs.

Each job has `writer(stream)`, which returns a configured `DataStreamWriter` that the caller starts
with a trigger of their choice, and `read()`, which returns the current result. A job stores its
checkpoint and tables under one `path`; restarting with the same path gives exactly-once results.
"""
