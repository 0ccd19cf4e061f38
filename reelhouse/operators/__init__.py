"""Reusable DataFrame operators: key checks, merges, snapshots, sweeps, sketches."""
