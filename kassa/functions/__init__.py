"""Column expressions: dates, money, payload decoding and document encoding."""
