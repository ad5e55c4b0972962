"""Ingestion of delivered CSV files into tables."""
