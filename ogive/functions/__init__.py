"""Scalar helpers: Spark SQL expression builders and probability distributions."""
