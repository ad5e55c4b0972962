"""Features and diagnostics for tables of forecast requests."""
