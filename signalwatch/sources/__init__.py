"""Readers for logs and uploads, and writers that commit their output atomically."""
