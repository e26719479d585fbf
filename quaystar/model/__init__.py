"""Table, key and feed format definitions used to derive joins, checks and DDL."""
