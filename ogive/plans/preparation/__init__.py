"""Jobs that load, clean, transform and split data."""
