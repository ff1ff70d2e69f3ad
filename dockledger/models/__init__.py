"""Forecasts, predictions and anomaly scores."""
