"""Structured Streaming jobs, triggers and progress reporting."""
