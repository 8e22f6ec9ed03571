"""Inputs: the message topic (stream or bounded range) and side tables."""
