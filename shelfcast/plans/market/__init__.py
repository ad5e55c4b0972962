"""Market analysis of seller pricing, promotions and competitive response."""
