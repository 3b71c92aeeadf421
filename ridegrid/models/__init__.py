"""Forecasting and clustering models trained on trips and messages."""
