"""Structured Streaming jobs for incoming scoring requests and the prediction log."""
