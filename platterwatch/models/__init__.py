"""Boosted-tree failure models: training, persistence, scoring and voting."""
