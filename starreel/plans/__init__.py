"""Warehouse batch jobs: cleaning, loading, maintenance, validation and analytics."""
