"""Shared storage utilities: file system operations, working folders and commit-based tables."""
