"""Batch jobs: each takes its inputs and output tables, publishes, and reports what it wrote."""
