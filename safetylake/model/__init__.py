"""The severity classifier: features, time windows, preprocessing, training, metrics and model registry."""
