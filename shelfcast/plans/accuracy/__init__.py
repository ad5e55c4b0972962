"""Accuracy reports for the forecasts in the ledger."""
