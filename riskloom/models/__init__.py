"""Feature preparation, training, persistence and scoring for loan default models."""
