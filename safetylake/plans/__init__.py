"""Recurring jobs: warehouse refresh, and severity model training, monitoring and retraining."""
