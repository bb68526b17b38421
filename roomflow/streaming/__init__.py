"""Structured Streaming jobs and the state they carry between micro-batches."""
