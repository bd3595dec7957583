"""Forecasting models, from linear trends to pooled regression, and their evaluation."""
