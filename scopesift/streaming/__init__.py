"""Structured Streaming jobs that incrementally update stores and tables and resume from checkpoints."""
