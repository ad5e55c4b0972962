"""Cleaning and auditing of the price history, campaigns and product hierarchy."""
