"""Star schema analytics: OLAP operations, trends, fleet reports, growth forecasts and dashboard data."""
