"""Forecasting, suggestion and scoring models trained on the shop's history."""
