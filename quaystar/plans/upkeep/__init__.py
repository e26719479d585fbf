"""Warehouse maintenance: clean up dimension members, track enrichment and maintain derived tables."""
