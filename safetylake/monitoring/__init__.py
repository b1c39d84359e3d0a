"""Production model monitoring: drift against the training profile, service health and retraining decisions."""
