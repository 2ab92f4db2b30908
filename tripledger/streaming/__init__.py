"""Structured Streaming jobs that resume from their output folder on restart."""
