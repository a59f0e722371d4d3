"""Batch jobs that update stored tables incrementally and are safe to interrupt and retry at any point."""
