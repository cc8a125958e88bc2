"""Reusable DataFrame operators: line hygiene, closing snapshots, ordered
scans over range partitions, pivots, sampling and metrics."""
