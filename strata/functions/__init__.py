"""Column-level building blocks: numeric text parsing, checked casts, dates, VARIANT."""
