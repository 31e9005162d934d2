"""Batch and streaming jobs that monitor saved runs, logged predictions and workspace events."""
