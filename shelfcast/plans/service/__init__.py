"""Processing of forecast and actual-price calls, and ledger maintenance."""
