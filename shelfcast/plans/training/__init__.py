"""Training, validating and publishing new models."""
