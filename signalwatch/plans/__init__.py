"""Batch jobs. Each takes its inputs and an output folder, and publishes tables and a report."""
