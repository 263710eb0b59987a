"""Batch jobs that maintain persisted tables. Each can safely be interrupted and rerun."""
