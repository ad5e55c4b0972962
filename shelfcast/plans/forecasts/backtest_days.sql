SELECT DISTINCT sku, day FROM backtest_cases
