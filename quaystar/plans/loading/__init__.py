"""Star schema loads. Each load is idempotent and runs as one atomic warehouse transaction."""
