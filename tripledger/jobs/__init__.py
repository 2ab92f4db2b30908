"""Idempotent batch jobs that persist their results to an output folder."""
