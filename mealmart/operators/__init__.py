"""Table-agnostic DataFrame operations shared across jobs."""
