"""Tables that are updated incrementally in batches and can recover from a crash at any point."""
