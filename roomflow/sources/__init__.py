"""Readers of the stored tables and of topic streams."""
