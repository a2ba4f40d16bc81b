"""Batch jobs. Each reads a source, applies operators, writes a target, and is safe to rerun."""
