"""Table schemas, loading and validation."""
