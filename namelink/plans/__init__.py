"""End-to-end batch jobs that take table names and paths and write their results to storage."""
