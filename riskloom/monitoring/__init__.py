"""Monitoring metrics for deployed models, and decision rules to keep, watch, retrain or roll them back."""
