"""File-to-file batch jobs. Each takes input and output paths and commits one output directory."""
