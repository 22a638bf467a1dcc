"""Forecasting, prediction and clustering models, trained and applied with Spark."""
