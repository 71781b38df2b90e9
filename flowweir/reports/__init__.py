"""Read-only DataFrame reports on flows, deliveries, detectors and training runs."""
