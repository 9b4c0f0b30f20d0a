"""Structured Streaming versions of the jobs, for folders that continuously receive new files."""
