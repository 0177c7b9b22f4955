"""Utilities that keep work evenly distributed across the cluster for large tables and skewed keys."""
