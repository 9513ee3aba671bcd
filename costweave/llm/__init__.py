"""Preparing text for language models: scoring, filtering, de-duplication, mixing, encoding and packing."""
