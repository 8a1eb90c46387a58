"""Structured Streaming jobs that keep tables current as exports and deliveries arrive."""
