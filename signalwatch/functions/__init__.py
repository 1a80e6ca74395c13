"""Column expressions for raw text parsing, signal physics and detection metrics."""
