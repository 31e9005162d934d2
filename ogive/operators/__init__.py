"""DataFrame transformations for profiling, cleaning, association, outlier detection and clustering."""
