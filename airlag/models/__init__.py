"""Training, tuning, scoring, inspection and persistence of the delay models."""
