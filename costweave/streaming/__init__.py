"""Structured Streaming jobs over bill deliveries as they land."""
