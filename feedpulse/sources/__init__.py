"""Table schemas, strict readers and the writers of stored tables."""
