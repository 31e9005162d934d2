"""Outlier and anomaly scoring. Each method returns an ``OutlierDetection`` and never drops rows."""
