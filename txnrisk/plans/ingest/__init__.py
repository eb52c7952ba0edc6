"""Ingestion of uploaded CSV files into tables."""
