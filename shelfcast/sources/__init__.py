"""I/O for input tables, CSV deliveries, databases, stored results and scratch space."""
