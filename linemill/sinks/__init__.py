"""Writers for text outputs, quarantined lines and directory trees."""
