"""Forecasts, scores and estimates learned from the orders and logs."""
