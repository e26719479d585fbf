"""Read-only data quality checks, audits and reconciliations that return findings for manual review."""
