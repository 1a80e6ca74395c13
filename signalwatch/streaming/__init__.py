"""Streaming jobs that keep tables correct despite late, duplicate or out-of-order rows."""
