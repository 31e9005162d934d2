"""Outlier detection, principal component analysis and clustering jobs."""
