"""Storage, scoring, training and evaluation of boosted regression trees."""
