"""Training, persistence, scoring and evaluation of intrusion detection models."""
