"""Reusable operators: current values, exact sums, per-group argmax, population snapshots, file I/O tasks."""
