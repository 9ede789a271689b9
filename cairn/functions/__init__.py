"""Column expressions: text parsing, numbers, JSON payloads, formatting and geometry."""
