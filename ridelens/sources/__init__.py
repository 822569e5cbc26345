"""Data sources and sinks. Every write has an identifier, which makes it idempotent."""
