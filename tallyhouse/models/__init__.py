"""Scoring, clustering and forecasting models trained on warehouse data."""
