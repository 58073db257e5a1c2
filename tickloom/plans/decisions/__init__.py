"""Trading decision, cost and calibration queries for probabilities logged by an external model."""
