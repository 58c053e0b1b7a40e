"""Forecasts, and models that impute missing tags and feed values."""
