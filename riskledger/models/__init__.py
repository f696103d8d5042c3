"""Training, calibration and inspection of the account risk models."""
