"""Column-level building blocks: rules, measures and message decoding."""
