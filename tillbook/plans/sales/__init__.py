"""Sales analytics by product, period, price and basket."""
