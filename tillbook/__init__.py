"""Profit, stock and credit analytics for hand-edited point-of-sale sheets, on Spark."""
