"""Column expressions: cutoff days, encoders, flags, keys and half-to-even rounding."""
