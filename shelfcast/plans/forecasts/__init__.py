"""Forecasting and backtesting with the stored models."""
