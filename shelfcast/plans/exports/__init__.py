"""Jobs that export the ledger to CSV and import it from a database."""
