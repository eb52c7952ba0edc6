"""Data exports, SQL queries over exported data, manifest imports and the dashboard."""
