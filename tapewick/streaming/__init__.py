"""Structured Streaming jobs.

Each job takes a streaming DataFrame, a sink and a checkpoint directory, and returns the started
query. By default it processes all available data and stops; with ``follow=True`` it keeps running.
When restarted with the same checkpoint, it resumes from where it stopped or failed.
"""
