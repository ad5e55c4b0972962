SELECT sku, day FROM dated_ledger
