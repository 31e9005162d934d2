"""Exploratory data analysis jobs that profile datasets and the relationships between their columns."""
