"""Distributed training and inference for a detector's three models."""
