"""Training, persistence and inference for forecast models."""
