"""Extract, parse and validate source data before loading."""
