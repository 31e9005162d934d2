"""Histogram-based decision trees, random forests and gradient boosting on partitioned data.

Spark ML's learners are limited to depth 30, do not apply shrinkage to the first boosted tree, and need separate passes
for every fold and hyperparameter setting. Here all trees in a fit are grown together, with one data pass per level.
"""
