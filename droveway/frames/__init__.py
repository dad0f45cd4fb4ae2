"""Domain-independent DataFrame utilities for columns, aggregation, joins, ordering and checkpointing."""
