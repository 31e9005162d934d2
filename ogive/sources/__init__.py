"""Readers and writers for CSV files, versioned job outputs and workspaces."""
