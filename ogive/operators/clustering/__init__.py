"""K-means, hierarchical and density-based clustering, and cluster quality metrics.

The clustering functions return the input rows with a ``cluster`` column, numbered from 0 in order
of each cluster's smallest row key. Features are median-imputed and, by default, standardized.
"""
