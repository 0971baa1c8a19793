"""Estimation and prediction models trained on sheet data."""
