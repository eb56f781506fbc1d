"""Scoring, segmentation and forecasting models trained on historical data."""

# Default training data cutoff: 9 March 2025, 00:00 UTC.
CUTOFF_TS = 1741478400
