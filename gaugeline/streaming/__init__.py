"""Structured Streaming jobs that incrementally update stored tables.

Each job stores its tables and checkpoint in a single directory. Restarting a job on the same directory
resumes from the checkpoint, and writes are idempotent, so a retried micro-batch is applied exactly once.
"""
