"""Training, validation, persistence, scoring and explanation of loan default models."""
