"""Column expressions: time arithmetic, JSON payloads, domain measures and regression sums."""
